"""Scores and spans on held-out texts; the words, insults included, are made up for the test."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np

from pitwall.llm import toxicity
from pitwall.llm.toxicity import Tagger, lowered, score, train


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    plain, rude = [f"{a}{b}" for a in "bcdfghklmn" for b in ("alo", "eri", "ust")], ["zogface", "zogbrain", "quarkle"]
    text = lambda bad: " ".join(rng.choices(plain, k=30) + rng.choices(rude, k=3 * bad) + rng.choices(plain, k=9))
    docs = [(i, text(i % 4 == 0), "kept") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = spark.createDataFrame([*docs, (500, None, "kept"), (501, "", "kept")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in score(rows, train(rows, labels)).collect()}
    assert len(got) == 402 and all((got[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert {docs[300][1][x.start : x.end] for x in got[300].spans} <= set(rude) and got[300].spans
    assert got[500].score == got[501].score < 0.5 and not got[500].spans


def test_without_both_classes_every_text_is_clean(spark):
    rows = spark.createDataFrame([(i, f"zogface {i} quarkle") for i in range(20)], "doc_id long, text string")
    for found in ([], [(i, 0) for i in range(20)], [(i, 1) for i in range(20)]):
        labels = spark.createDataFrame(found, "doc_id long, toxic int")
        assert all(r.score < 0.5 for r in score(rows, train(rows, labels)).collect())
    assert score(rows.limit(0), train(rows, labels)).count() == 0


def test_marginals_equal_an_enumeration_of_all_paths():
    rng = np.random.default_rng(1)
    tagger = Tagger({}, rng.standard_normal(4), rng.standard_normal(4), rng.standard_normal((2, 2)), np.zeros(3))
    x = rng.integers(0, 4, (3, 6))
    found, _ = tagger.marginals(x, np.ones(x.shape, bool))
    for row, emission in zip(found, tagger.emission(x), strict=True):
        paths = np.array(list(itertools.product((0, 1), repeat=6)))
        weights = np.exp(paths @ emission + tagger.change[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        assert np.allclose(row, weights @ paths / weights.sum())


def test_lower_case_keeps_places():
    assert lowered("İSTANBUL Straße") == "İstanbul straße" and lowered("ABC") == "abc"


def test_texts_are_fitted_on_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic, weight: (os.getpid(), texts, toxic.tolist()))
    docs = spark.createDataFrame([(2, "b"), (1, "a"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (None, 1)], "doc_id long, toxic int")
    process, texts, toxic = toxicity.train(docs, labels)
    assert process != os.getpid() and texts == ["a", "b", None] and toxic == [1, 0, 0]
