"""The suffix tree against a direct search for the longest context, and word scores against direct counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import suffix_tree
from pitwall.llm.shared import share
from pitwall.llm.suffix_tree import DEPTH, score, stream, tokens


def _tree(texts):
    """The next-byte distribution of every kept context, one context after the other."""
    contexts: dict[bytes, np.ndarray] = {}
    data, owner = stream(texts)
    for i in np.flatnonzero(owner >= 0):
        for n in range(DEPTH + 1):
            contexts.setdefault(data[i - n : i].tobytes(), np.zeros(256))[data[i]] += 1
    chance = {b"": (contexts[b""] + 1) / (contexts[b""].sum() + 256)}
    for context in sorted(contexts, key=len)[1:]:
        parent = next(chance[context[i:]] for i in range(1, len(context) + 1) if context[i:] in chance)
        count = contexts[context]
        total, kinds, seen = count.sum(), (count > 0).sum(), count > 0
        if total >= suffix_tree.LEAST and (count[seen] * np.log(count[seen] / total / parent[seen])).sum() >= suffix_tree.GAIN:
            chance[context] = (count + kinds * parent) / (total + kinds)
    return chance


@pytest.mark.parametrize("frequent", [0, 300, 1_000_000])
def test_scores_follow_the_longest_context(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    monkeypatch.setattr(suffix_tree, "TASK", 500)
    rng = random.Random(1)
    docs = [(i, "".join(rng.choices(["ab", "b", "c", " ", "abcabca"], [5, 2, 2, 1, 1], k=rng.randrange(400)))) for i in range(60)] + [(60, None), (61, "never é seen")]
    chance = _tree([tokens(x) for i, x in docs if i % 5])
    assert max(map(len, chance)) == DEPTH and all(math.isclose(x.sum(), 1) for x in chance.values())

    def expected(text):
        data, owner = stream([tokens(text)])
        longest = lambda i: next(chance[data[i - n : i].tobytes()] for n in range(DEPTH, -1, -1) if data[i - n : i].tobytes() in chance)
        return sum(math.log10(longest(i)[data[i]]) for i in np.flatnonzero(owner >= 0))

    got = {r.doc_id: r.score for r in score(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == len(docs)
    assert all(math.isclose(got[i], expected(x), rel_tol=1e-5) for i, x in docs)


def test_contexts_count_however_large_the_corpus(spark):
    rng = random.Random(3)
    filler = ["".join(rng.choices("abcde ", k=50_000)) for _ in range(60)]
    docs = [*enumerate(filler), (100, "xyzxyzw " * 20), (-1, "xyzxyzw"), (-2, "xyzxyza")]
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") >= 0).collect()}
    assert got[-1] > got[-2] + 1


def test_word_scores(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON", 5)
    rng = random.Random(2)
    words = [f"w{i}É" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words, range(1, 41), k=rng.randrange(50))).upper()) for i in range(120)] + [(500, None), (501, "never seen"), (None, "w1É"), (5, "again")]
    train = [x for i, x in docs if zlib.crc32(str("" if i is None else i).encode()) % 10]
    counts = Counter(w for x in train for w in tokens(x))
    total, different = sum(counts.values()), len(counts)
    rows = score(spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int"), share(F.col("doc_id"), 10) != 0).collect()
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows)
    base = lambda x: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in tokens(x))
    assert got == sorted((i or -1, len(tokens(x)), sum(w in counts for w in tokens(x)), total, round(base(x), 6)) for i, x in docs)
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


@pytest.mark.parametrize("rows", [[], [(1, "only one")]])
def test_little_to_learn_from(spark, rows):
    got = score(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0)] * len(rows)
