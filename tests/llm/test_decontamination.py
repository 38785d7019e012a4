"""Contaminated word ranges against a comparison of every window."""

from __future__ import annotations

import random
import re

from pitwall.llm.decontamination import contaminated_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _expected(text, items, span):
    words, hit, ids = WORD.findall(_lower(text)), set(), []
    for item_id, item in items:
        theirs = WORD.findall(_lower(item))
        n = min(span, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        found = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
        hit |= {i + j for i in found for j in range(n)}
        ids += [item_id] * bool(found)
    return len(words), len(hit), sorted(ids)


def test_equals_a_comparison_of_every_window(spark):
    rng = random.Random(5)
    vocabulary = ["the", "Of", "été", "x1", "zu", "la", "on"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(n)) for i, n in enumerate([10, 12, 30, 11, 3, 5, 0, 25, 9])] + [(9, None), (10, "same same same")]
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    for i in range(60, 110):  # passages cut out of items, most of them just long enough
        _, item = items[rng.choice([2, 7])]
        words = item.split()
        at, n = rng.randrange(12), rng.randrange(7, 14)
        docs.append((i, f"{text(9)} {' '.join(words[at:at + n]).upper()} {text(4)}"))
    docs += [(200, None), (201, ""), (202, "..."), (None, items[2][1]), (5, "a"), (5, "a"), (203, "same " * 3000)]
    got = contaminated_spans(
        spark.createDataFrame([(*x, "kept", 1) for x in docs], "doc_id long, text string, item_id string, n_hit int"), spark.createDataFrame(items, "item_id long, text string"), span=10
    ).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1] or "")
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_hit, r.item_ids) for r in got), key=key) == sorted(((i, x, *_expected(x, items, 10)) for i, x in docs), key=key)
    assert {r.item_id for r in got} == {"kept"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert contaminated_spans(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in contaminated_spans(docs, items.limit(0)).collect()] == [0]
