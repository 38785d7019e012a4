"""Quality on held-out texts, odd rows and word contexts; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from pitwall.llm import quality
from pitwall.llm.quality import PRIOR, contexts, fit, index_vectors, pooled, score, train

SCHEMA = "doc_id long, text string, score string"


def _texts(n):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("alo", "eri", "ust", "ento")]
    plain = lambda: " ".join(rng.choices(words, k=rng.randint(8, 60)))
    bad = [lambda: " ".join(f"{w} {rng.choice('#&%')}" for w in plain().split()), lambda: " ".join([rng.choice(words)] * 40)]
    return [rng.choice(bad)() if i % 4 == 0 else plain() for i in range(n)]


def test_held_out_texts_and_odd_rows(spark):
    docs = [(i, text, "kept") for i, text in enumerate(_texts(600))]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (5, None), (3, 1)], "doc_id long, quality int")
    rows = spark.createDataFrame([*docs, docs[0], (700, None, "x"), (701, "", "x"), (None, "balo", None)], SCHEMA)
    got = score(rows, train(rows, labels)).collect()
    by_id = {r.doc_id: r.score for r in got}
    assert len(got) == 604 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(by_id[i] >= 0.5) == (i % 4 > 0) for i in range(400, 600)]) >= 0.98
    assert by_id[700] == by_id[701]


def test_without_labels_or_with_one_class(spark):
    rows = spark.createDataFrame([(i, "some words", "x") for i in range(4)], SCHEMA)
    labels = lambda *rows: spark.createDataFrame(rows, "doc_id long, quality int")
    scores = lambda *found: {round(r.score, 6) for r in score(rows, train(rows, labels(*found))).collect()}
    assert scores() == {PRIOR}
    assert scores((0, 1), (1, 1)) == {round((2 + PRIOR) / 3, 6)}
    assert scores((0, 0), (1, 0)) == {round(PRIOR / 3, 6)}
    empty = spark.createDataFrame([], SCHEMA)
    assert score(empty, train(empty, labels())).count() == 0


def test_contexts_and_pools_against_loops(monkeypatch):
    monkeypatch.setattr(quality, "TOKENS", 7)
    monkeypatch.setattr(quality, "PIECE", 5)
    texts = ["a b c a, d 12", None, "e", "a c " * 6]
    index, sums, numbers = index_vectors(), np.zeros((quality.WORDS + 1, quality.SIZE), np.int64), quality._Numbers()
    words, sizes = quality._tokens(texts, numbers)
    assert sizes.tolist() == [7, 0, 1, 12]
    contexts(words, sizes, index, sums)
    expected = np.zeros_like(sums)
    for part in np.split(words, np.cumsum(sizes)[:-1]):
        for i, word in enumerate(part):
            for other in (*part[max(i - 2, 0) : i], *part[i + 1 : i + 3]):
                expected[word] += index[other]
    assert (sums[: quality.WORDS] == expected[: quality.WORDS]).all()
    vectors = np.random.default_rng(1).standard_normal((quality.WORDS, quality.SIZE)).astype(np.float32)
    x = pooled(texts, vectors, numbers)
    v = vectors[words[8:]]
    assert np.allclose(x[3, : 2 * quality.SIZE], np.concatenate([v.mean(axis=0), v.std(axis=0)]), atol=1e-4) and not x[1].any()


def test_temperature_calibrates_noisy_labels():
    rng = np.random.default_rng(3)
    x = np.zeros((4000, quality.POOLED))
    x[:, :5] = rng.standard_normal((4000, 5))
    chance = 1 / (1 + np.exp(-2 * x[:, 0]))
    good = (rng.random(4000) < chance).astype(np.int64)
    model = fit(np.zeros((1, 1)), x[:2000], good[:2000], np.ones(2000))
    found = quality._chance(model.output(x[2000:]) / model.temperature)
    for low in (0, 0.25, 0.5, 0.75):
        of = (found >= low) & (found < low + 0.25)
        assert abs(found[of].mean() - good[2000:][of].mean()) < 0.08
