"""Links and groups of vectors against all cosines."""

from __future__ import annotations

import numpy as np

from pitwall.llm import vectors
from pitwall.llm.vectors import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, copies int"


def _clusters(rng, n, size=64):
    base = rng.standard_normal((n // 10, size))
    return (base[rng.integers(0, len(base), n)] + 0.25 * rng.standard_normal((n, size)) * rng.random((n, 1))).astype(np.float32)


def test_recall_and_precision(spark):
    x = _clusters(np.random.default_rng(1), 900)
    labels = np.arange(900) % 3
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame([(i, v.tolist(), int(labels[i]), 1) for i, v in enumerate(x)], SCHEMA)).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (u @ u.T >= 0.93) & (labels[:, None] == labels)
    expected = linked.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(900)])
    assert (found <= expected).all() and found.sum() >= 0.97 * expected.sum() > 1000
    assert all(labels[got[i].component_id] == labels[i] and got[i].component_id <= i for i in range(900))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [1.0, 0.0], 1), (6, [1.0, 0.0], None), (7, [0.0, 0.0], 1), (8, None, 1), (9, [nan, 1.0], 1), (10, [inf, 1.0], 1), (11, [None, 1.0], 1), (12, [], 1), (None, [1.0, 0.0], 1), (13, [1.0, 0.0], 2), (14, [1.0, 0.0, 0.0], 1)]
    got = near_duplicates(spark.createDataFrame([(*x, 1) for x in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    assert found == {x: (2, 3, x == 3) for x in (3, 4, 5)} | {x: (0, x, True) for x in (6, 7, 8, 9, 10, 11, 12, None, 13, 14)}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    x = np.random.default_rng(2).standard_normal(64) + 0.02 * np.random.default_rng(3).standard_normal((60, 64))
    monkeypatch.setattr(vectors, "PART", 7)
    got = near_duplicates(spark.createDataFrame([(i, v.tolist(), 0, 1) for i, v in enumerate(x)], SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}
