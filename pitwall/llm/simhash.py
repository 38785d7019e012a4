"""Near-duplicate documents by SimHash fingerprints, compared around the words of a covering code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.shared import stored

SEED = 42
BITS = 64
#: Hashes whose bits are counted at a time.
SLICE = 65_536


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    w = (text or "").encode().lower().split()  # both know ASCII letters and white space only
    if not w:
        return 0
    if len(w) > words:
        shingles = map(b" ".join, zip(*(w[i:] for i in range(words)), strict=False))
    else:
        shingles = [b" ".join(w)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), SLICE):
        ones += np.unpackbits(hashes[i : i + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the fingerprint as a signed long."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), words) for x in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "f"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {doc_id}, f long")


def anchors(f: np.ndarray, low: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors for the bits low to low + width of fingerprints: the nearest of each, and all within one bit more.

    The anchors are the words of a Hamming code over the first 2^r - 1 of these bits, joined
    with every value of the remaining ones. Each value lies within one bit of exactly one
    anchor (covering radius 1), so if two values differ in at most one bit, the nearest
    anchor of either is among the anchors within two bits of the other."""
    r = (width + 1).bit_length() - 1
    n = 2**r - 1
    x = f >> np.uint64(low) & np.uint64(2**width - 1)
    syndrome = np.zeros(len(x), np.uint64)
    for i in range(r):
        mask = sum(1 << p - 1 for p in range(1, n + 1) if p >> i & 1)
        syndrome |= (np.bitwise_count(x & np.uint64(mask)).astype(np.uint64) & np.uint64(1)) << np.uint64(i)
    flip = lambda p: np.where(p > 0, np.uint64(1) << (np.maximum(p, 1) - np.uint64(1)), np.uint64(0))
    nearest = x ^ flip(syndrome)
    reached = [nearest] + [nearest ^ np.uint64(1 << p) for p in range(n, width)]
    for p in range(1, n + 1):  # two flipped bits p and q with p xor q = syndrome; each pair once
        q = syndrome ^ np.uint64(p)
        reached.append(np.where((syndrome > 0) & (q > p), x ^ np.uint64(1 << p - 1) ^ flip(q), nearest))
    return nearest, np.stack(reached, axis=1)


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints ``f`` that differ in at most ``distance`` bits.

    ``fingerprints`` holds each once. The bits are cut into distance // 2 + 1 bands, so two
    fingerprints within the distance differ in at most one bit of some band. For each band a
    fingerprint is filed under its nearest anchor and looked up under all anchors within
    covering radius plus one; those that meet are compared in full."""
    bands = distance // 2 + 1
    edges = [round(i * BITS / bands) for i in range(bands + 1)]

    def filed(batches: Iterable[pa.RecordBatch], near: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for band in range(bands):
                nearest, reached = anchors(f, edges[band], edges[band + 1] - edges[band])
                keys = nearest[:, None] if near else reached
                # a repeated anchor of a row stands for none
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != nearest[:, None]
                key, own = keys[new], np.broadcast_to(f[:, None], keys.shape)[new]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), band, np.int32)), pa.array(key.view(np.int64)), pa.array(own.view(np.int64))], ["band", "anchor", "f"])

    schema = "band int, anchor long, f long"
    home = fingerprints.mapInArrow(lambda x: filed(x, True), schema).withColumnRenamed("f", "a")
    reach = fingerprints.mapInArrow(lambda x: filed(x, False), schema).withColumnRenamed("f", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return home.join(reach, ["band", "anchor"]).where((F.col("a") != F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of ``docs``.

    Documents link if their fingerprints (of shingles of ``words`` words, letters A-Z in lower
    case) differ in at most ``distance`` bits; component_id is the smallest doc_id reachable.
    Texts without words, NULL ones included, have fingerprint zero and link like any other.
    A NULL doc_id never names a component that has another. Equal fingerprints are compared
    once, so groups of copies cost no more than one document."""
    prints = stored(with_fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("f").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = components(links(distinct.select("f"), distance)).withColumnRenamed("node", "f")
    group = F.coalesce("component", "f")
    rooted = distinct.join(found, "f", "left").select("f", "first", group.alias("root"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = stored(rooted.join(first, "root").select("f", "component_id"), "fingerprint-components")
    return prints.join(known, "f").select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
