"""Near-duplicate embeddings, found with randomly rotated binary codes and confirmed exactly."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.shared import stored

#: Vectors with equal bits in one of the bands are compared.
BANDS, BAND_BITS = 24, 14
#: Vectors that one group of small buckets holds on average, and that a part of a large bucket holds.
PART = 1500
#: Pairs computed at a time.
SLICE = 100_000
#: Standard deviations of the estimate within which a pair is computed exactly.
CONFIDENCE = 4.0


@cache
def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def band_codes(x: np.ndarray) -> np.ndarray:
    """For every vector, BANDS numbers of BAND_BITS bits: signs of its coordinates after random rotations."""
    rotations = -(-BANDS * BAND_BITS // x.shape[1])
    signs = np.concatenate([x @ rotation(x.shape[1], 1 + i) > 0 for i in range(rotations)], axis=1)
    bits = signs[:, : BANDS * BAND_BITS].reshape(len(x), BANDS, BAND_BITS)
    return (bits << np.arange(BAND_BITS)).sum(axis=2).astype(np.int32)


class Estimates:
    """Unbiased estimates of inner products of unit vectors from their binary codes.

    The code of a vector is the signs of its rotated coordinates, scaled to length one. Its
    product with the vector itself is stored as the correction factor; dividing by it makes
    the code's product with any other vector an unbiased estimate, whose spread follows from
    the factor and the dimension."""

    def __init__(self, x: np.ndarray) -> None:
        size = x.shape[1]
        self.turned = x @ rotation(size, 0)
        self.code = np.where(self.turned > 0, 1.0, -1.0) / math.sqrt(size)
        self.factor = np.maximum((self.code * self.turned).sum(axis=1), 1e-9)
        self.spread = np.sqrt(np.maximum(1 / self.factor**2 - 1, 0) / max(size - 1, 1))

    def may_reach(self, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
        """Which pairs the confidence bound does not rule out."""
        estimate = np.einsum("ij,ij->i", self.code[a], self.turned[b]) / self.factor[a]
        return estimate + CONFIDENCE * self.spread[a] >= threshold


def _pairs(bucket: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of equal values in a sorted array, each pair once."""
    for apart in range(1, len(bucket)):
        a = np.flatnonzero(bucket[apart:] == bucket[:-apart])
        if not len(a):
            return
        for i in range(0, len(a), SLICE):
            yield a[i : i + SLICE], a[i : i + SLICE] + apart


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of n positions that each reaches by links."""
    label, old = np.arange(n), None
    while old is None or (label != old).any():
        old = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    return label


def compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between vectors that share a bucket; for parts of a large bucket, between two of its parts.

    Per vector: how many rows it links to here, and the smallest vector it reaches here. A
    pair that meets in several bands counts in the first one only."""
    group = group.sort_values("id", kind="stable").sort_values("bucket", kind="stable")
    own_part = group["low"].iloc[0] == group["high"].iloc[0]
    x, codes = np.stack(group["unit"].to_numpy()), np.stack(group["codes"].to_numpy())
    band, part = group["band"].to_numpy(), group["part"].to_numpy()
    earlier = np.arange(codes.shape[1])
    estimates, found = Estimates(x), []
    for a, b in _pairs(group["bucket"].to_numpy()):
        keep = estimates.may_reach(a, b, threshold)
        keep &= own_part | (part[a] != part[b])
        a, b = a[keep], b[keep]
        first = ~((codes[a] == codes[b]) & (earlier < band[a][:, None])).any(axis=1)
        keep = first & (np.einsum("ij,ij->i", x[a], x[b]) >= threshold)
        found.append((a[keep], b[keep]))
    a, b = (np.concatenate([np.zeros(0, np.int64), *(pair[i] for pair in found)]) for i in (0, 1))
    copies, ids = group["copies"].to_numpy(), group["id"].to_numpy()
    links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": ids[_roots(len(x), a, b)]})[links > 0]


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels are equal and not NULL and their cosine, in double precision,
    is at least ``threshold``; n_links counts the other rows linked, component_id is the
    smallest vec_id reachable, and kept marks the row that has it. Vectors that are NULL,
    empty, zero or hold a NULL or non-finite component link with nothing.

    Equal vectors are compared once. Candidates share a label and one of BANDS groups of
    BAND_BITS sign bits: a pair at a cosine of 0.93 is found with a probability of 0.987, a
    closer one more surely. No pair becomes a row, and a bucket of any size is compared in
    parts of PART vectors."""
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (square > 0) & (square < float("inf"))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v")).withColumn("usable", F.coalesce(usable, F.lit(False)))
    valid = rows.where("usable")
    distinct = valid.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def coded(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["v"].map(len)):
                x = np.stack(rows["v"].to_numpy())
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                yield pd.DataFrame({"label": rows["label"], "id": rows["id"], "copies": rows["copies"], "size": size, "unit": list(x), "codes": list(band_codes(x))})

    label, vec_id = (vectors.schema[c].dataType.simpleString() for c in ("label", "vec_id"))
    codes = stored(distinct.mapInPandas(coded, f"label {label}, id {vec_id}, copies long, size int, unit array<double>, codes array<int>"), "codes")
    banded = codes.select("*", F.posexplode("codes").alias("band", "code")).withColumn("bucket", F.xxhash64("label", "size", "band", "code"))
    sizes = stored(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    shelves = (sizes.agg(F.sum("n")).first()[0] or 0) // PART + 1
    placed = (
        banded.join(sizes, "bucket")
        .withColumn("parts", F.ceil(F.col("n") / PART)).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
        .withColumn("shelf", F.when(F.col("parts") > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(shelves))))
    )
    schema = f"id {vec_id}, links long, root {vec_id}"
    found = stored(placed.groupBy("shelf", "low", "high").applyInPandas(lambda group: compare(group, threshold), schema), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "id", "left").join(groups, "id", "left").select("label", "v", "copies", "links", F.coalesce("component", "id").alias("component_id"))
    linked = valid.join(stored(known, "vector-components"), ["label", "v"]).select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
