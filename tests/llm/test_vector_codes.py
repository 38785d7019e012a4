"""Codes and codebooks against a plain k-means over all vectors; the vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from pitwall.llm import vector_codes
from pitwall.llm.vector_codes import compress, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code int, row int"


def _expected(rows):
    """vec_id -> (code, error), and the digest of the codebooks, by plain loops."""
    x = {i: [math.floor(256 * float(np.float32(v))) for v in vector] for i, vector, *_ in rows}
    width = len(next(iter(x.values()))) // 16
    books = [[x[i][p * width : (p + 1) * width] for i in sorted(x)[:64]] for p in range(16)]
    far = lambda a, b: sum((m - n) ** 2 for m, n in zip(a, b, strict=True))

    def assign():
        out = {}
        for i, vector in x.items():
            parts = [vector[p * width : (p + 1) * width] for p in range(16)]
            out[i] = [min((far(part, entry), e) for e, entry in enumerate(books[p])) for p, part in enumerate(parts)]
        return out

    for _ in range(2):
        found = assign()
        for p in range(16):
            for e in range(len(books[p])):
                members = [x[i][p * width : (p + 1) * width] for i in x if found[i][p][1] == e]
                if members:
                    books[p][e] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    codes = {i: ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)) for i, found in assign().items()}
    return codes, hashlib.sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()


def test_against_plain_kmeans(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "TOGETHER", 50)
    monkeypatch.setattr(vector_codes, "AT_ONCE", 5000)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 32)).astype(np.float32) * 0.2
    # ties and a hot entry: many equal vectors, two of them among the first
    x[[3, 9, *range(100, 230)]] = x[3]
    rows = [(int(i) * 3 - 50, x[i].tolist(), None if i % 5 == 0 else int(i % 3), 1, 1) for i in rng.permutation(400)]
    found = compress(spark.createDataFrame(rows, SCHEMA))
    codes, digest = _expected(rows)
    got = with_label_errors(found.rows).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == codes and len(got) == 400 and found.digest() == digest
    for label in (None, 0, 1, 2):
        assert {r.label_error for r in got if r.label == label} == {sum(codes[i][1] for i, _, other, *_ in rows if other == label)}


def test_odd_vectors(spark):
    good, nan, inf = [0.5, -0.001] * 8, float("nan"), float("inf")
    odd = [None, [nan] * 16, [inf] + [0.0] * 15, [None] + [0.0] * 15]
    other = [[1.0] * 15, [1.0] * 32, [], [1e30] * 16]
    rows = [(1, good, 1), (1, good, 1), (2, [0.25] * 16, None), *((10 + i, v, 1) for i, v in enumerate(odd)), *((20 + i, v, 1) for i, v in enumerate(other))]
    found = compress(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA))
    got = sorted((r.vec_id, r.code, r.error) for r in found.rows.collect() if r.code)
    assert got == [(1, "00" * 16, 0), (1, "00" * 16, 0), (2, "02" * 16, 0)]
    assert sorted(r.vec_id for r in found.rows.collect() if r.code is None) == [20, 21, 22, 23]
    assert found.books[0, 0].tolist() == [128] and found.books[1, 0].tolist() == [-1]
    empty = compress(spark.createDataFrame([], SCHEMA))
    assert with_label_errors(empty.rows).count() == 0 and empty.digest() == hashlib.sha256(b"").hexdigest()
