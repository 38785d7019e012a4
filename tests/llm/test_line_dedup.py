"""Repeated lines against a comparison of all lines."""

from __future__ import annotations

import random

import numpy as np

from pitwall.llm.line_dedup import bands, linked, shape, similarities, without_repeated_lines


def _shingles(line):
    return {line[i : i + 4] for i in range(max(1, len(line) - 3))}


def _expected(docs, similarity):
    """Kept lines by document, comparing every line with every earlier one."""
    lines = [(i, n, x) for i, text in docs for n, x in enumerate((text or "").split("\n")) if x.strip()]
    parent = list(range(len(lines)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [_shingles(x) for *_, x in lines]
    for a in range(len(lines)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    gone = {lines[i][:2] for i in range(len(lines)) if root(i) != i}
    return {i: None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone) for i, text in docs}


def test_equals_a_comparison_of_all_lines(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randrange(2, 9)))
    base = [" ".join(word() for _ in range(rng.choice([2, 5, 12, 40, 90]))) for _ in range(60)]

    def line():
        x = rng.choice(base)
        if rng.random() < 0.5 and len(x) > 40:
            at = rng.randrange(len(x))
            x = x[:at] + rng.choice(["", "X", "yz"]) + x[at + 1 :]
        return x

    docs = [(i, "\n".join(line() if rng.random() < 0.8 else "" for _ in range(rng.randrange(8)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "x"), (104, "x\n x")]
    got = without_repeated_lines(spark.createDataFrame([(*x, "own") for x in docs], "doc_id long, text string, n_lines string"))
    rows = {r.doc_id: r for r in got.collect()}
    expected = _expected(docs, 0.8)
    differing = [i for i in expected if rows[i].text != expected[i]]
    assert len(rows) == len(docs) and len(differing) <= 1, differing  # candidates are found with a high probability
    assert sum(r.n_removed for r in rows.values()) > 100


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "same line\nother"), (1, "same line\nother"), (None, "same line"), (2, "same line\n")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.text, r.n_lines, r.n_removed) for r in without_repeated_lines(docs).collect())
    assert got == [(-1, "same line", 1, 0), (1, "other", 2, 1), (1, "other", 2, 1), (2, "", 1, 1)]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_that_differ_in_one_character(spark):
    docs = [(i, f"Copyright {2010 + i} by the authors, all rights reserved.\nown text {i}") for i in range(9)]
    got = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: int(i > 0) for i in range(9)}


def test_chains_within_one_band(spark):
    rng = random.Random(5)
    chains = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=700)) for _ in range(2)]
    # only neighbours in a chain are alike
    lines = [(rng.getrandbits(60), x[i : i + 60], n) for n, x in enumerate(chains) for i in range(0, 600, 6)]
    texts = spark.createDataFrame([x[:2] for x in lines], "digest long, line string")
    got = {r.digest: r.component for r in linked(texts.selectExpr("1L as band", "digest"), texts, 0.8).collect()}
    assert got == {x: min(y for y, _, m in lines if m == n) for x, _, n in lines}


def test_blank_lines_with_carriage_returns_stay(spark):
    docs = [(i, f"first {i} paragraph of its own {i * 7919}\r\n\r\n\t\r\nsame closing words\r\n") for i in range(3)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[0] == (docs[0][1], 2, 0)
    assert got[2] == (docs[2][1].replace("same closing words\r\n", ""), 2, 1)


def test_bands_follow_the_number_of_lines():
    rng = np.random.default_rng(1)
    base = ["".join(x) for x in rng.choice(list("abcdefghij klmnopqrstuvwxyz"), (400, 200))]
    # six changed characters of 200 leave a similarity of about 0.8
    near = ["".join("#" if i % 36 == 5 and i < 198 else c for i, c in enumerate(x)) for x in base]
    assert abs(similarities(base, near).mean() - 0.79) < 0.02
    for lines in (1000, 100_000_000):
        count, rows = shape(lines)
        found = (bands(base, count, rows) == bands(near, count, rows)).any(axis=1)
        assert found.mean() >= 0.95
        assert not (bands(base, count, rows) == bands(base[1:] + base[:1], count, rows)).any()
    assert shape(100_000_000)[1] > shape(1000)[1]


def test_similarities_against_sets():
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdé ", k=rng.choice([0, 1, 3, 4, 30, 900]))) for _ in range(60)]
    x, y = [a for a in lines for _ in lines], [b for _ in lines for b in lines]
    expected = [len(_shingles(a) & _shingles(b)) / len(_shingles(a) | _shingles(b)) for a, b in zip(x, y, strict=True)]
    assert np.allclose(similarities(x, y), expected)
