"""Repeated and nearly repeated lines, removed but for one."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.shared import in_slices, joined_small, row_key, stored

#: Characters of a shingle. Lines that differ in one character are alike (0.8) from 39 characters on.
SHINGLE = 4
#: A line that is not blank has a character that is no white space.
NOT_BLANK = r"\S"
#: Minima in each band of a signature for up to a million different lines. Of different lines of natural
#: text, about one pair in 80,000 shares a band; each further minimum divides that by RARER, so their
#: number follows that of the lines, and each line meets about as many others in a large corpus as in a small one.
ROWS, RARER = 7, 6
#: Chance that lines at a similarity of 0.8 share no band; it sets the number of bands.
MISSED = 0.02
#: Lines and characters of a band that are compared as one block; their number must fit in 15 bits.
BLOCK, CHARACTERS = 1_000, 2_000_000
#: Characters that a task takes up at a time, and pairs of lines.
SLICE, PAIRS = 500_000, 2_000
#: Cells that shingles are counted in to rule out pairs, a power of two.
CELLS = 256
#: One band in so many is compared ahead of the others.
FIRST = 6


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of SHINGLE characters, line after line, and where each line's begin.

    A shorter line is one shingle, filled up with zeros."""
    joined = ("\0" * SHINGLE).join(lines) + "\0" * SHINGLE
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    start = np.concatenate([[0], np.cumsum(size + SHINGLE)[:-1]])
    n = len(chars) - SHINGLE + 1
    h = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        h = h * np.uint64(0x100000001B3) + chars[i : i + n]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    count = np.maximum(size - SHINGLE + 1, 1)
    first = np.cumsum(count) - count
    return h[np.arange(count.sum()) + np.repeat(start - first, count)], first


def shape(lines: int) -> tuple[int, int]:
    """Bands of a signature and minima in each, for a number of different lines."""
    rows = ROWS + max(0, math.ceil(math.log(max(lines, 1) / 1_000_000, RARER)))
    return math.ceil(math.log(MISSED) / math.log(1 - 0.8**rows)), rows


def bands(lines: list[str], count: int, rows: int) -> np.ndarray:
    """``count`` keys for every line, each from ``rows`` minima of differently mixed shingle hashes."""
    h, first = shingles(lines)
    low, high = h.astype(np.uint32), (h >> np.uint64(32)).astype(np.uint32)
    mixers = np.random.default_rng(7).integers(0, 2**31, (count, rows), np.uint32) * np.uint32(2) + np.uint32(1)
    mixed, keys = np.empty_like(low), np.repeat(np.arange(count, dtype=np.uint64)[:, None], len(lines), axis=1)
    for band, i in np.ndindex(count, rows):
        np.multiply(low, mixers[band, i], out=mixed)
        np.bitwise_xor(mixed, high, out=mixed)
        key = (keys[band] + np.minimum.reduceat(mixed, first) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        keys[band] = key ^ key >> np.uint64(31)
    return keys.T


class Sets:
    """The sets of shingles of some lines, compared in pairs of line numbers."""

    def __init__(self, lines: list[str]) -> None:
        h, first = shingles(lines)
        line = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(first, append=len(h)))
        self.keys = _once(h >> np.uint64(16) | line << np.uint64(48))
        line = (self.keys >> np.uint64(48)).astype(np.int64)
        self.size = np.bincount(line, minlength=len(lines))
        self.first = np.cumsum(self.size) - self.size
        cell = line * CELLS + (self.keys & np.uint64(CELLS - 1)).astype(np.int64)
        self.cells = np.bincount(cell, minlength=len(lines) * CELLS).astype(np.int32).reshape(-1, CELLS)

    def similarities(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Jaccard similarity of each line of ``a`` and the same of ``b``."""
        size = self.size[a]
        pair = np.repeat(np.arange(len(a)), size)
        place = np.arange(len(pair)) + np.repeat(self.first[a] - np.cumsum(size) + size, size)
        wanted = self.keys[place] & np.uint64((1 << 48) - 1) | b[pair].astype(np.uint64) << np.uint64(48)
        found = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)] == wanted
        both = np.bincount(pair, found, len(a))
        return both / (size + self.size[b] - both)

    def alike(self, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
        """Whether pairs reach a similarity of ``least``.

        Two sets share at most the sum of the smaller counts of each cell, which rules out most pairs."""
        most = np.concatenate([np.minimum(self.cells[a[i : i + PAIRS]], self.cells[b[i : i + PAIRS]]).sum(axis=1) for i in range(0, len(a), PAIRS)] or [np.zeros(0)])
        out = most >= least * (self.size[a] + self.size[b] - most)
        out[out] = self.similarities(a[out], b[out]) >= least
        return out


def links_within(lines: list[str], unit: np.ndarray, component: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of line numbers that join all lines of a unit that are alike; lines of a unit stand together.

    Lines of one component are joined already. One line after the other is compared with all lines of its unit that it is not
    yet joined to, until every line has been, but for those of the largest component, which have then met all others."""
    sets, n = Sets(lines), len(lines)
    starts = np.concatenate([[True], unit[1:] != unit[:-1]])
    unit = np.cumsum(starts) - 1
    label = np.unique(unit * n + np.unique(component, return_inverse=True)[1], return_inverse=True)[1]
    rows, done, found = np.arange(n), np.zeros(n, bool), [(np.zeros(0, np.int64),) * 2]
    while len(rows):
        starts = np.flatnonzero(np.concatenate([[True], unit[rows[1:]] != unit[rows[:-1]]]))
        size = np.diff(starts, append=len(rows))
        largest = np.maximum.reduceat(np.bincount(label)[label[rows]] * n + rows, starts) % n
        waiting = ~done[rows] & (label[rows] != np.repeat(label[largest], size))
        leader = np.repeat(np.minimum.reduceat(np.where(waiting, rows, n), starts), size)
        rows, leader = rows[leader < n], leader[leader < n]
        met = ~done[rows] & (label[rows] != label[leader])
        a, b = leader[met], rows[met]
        alike = sets.alike(a, b, least)
        a, b = a[alike], b[alike]
        found.append((a, b))
        done[leader] = True
        new = np.arange(n)
        new[label[b]] = label[a]
        label = new[label]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def similarities(a: list[str], b: list[str]) -> np.ndarray:
    """Jaccard similarity of the sets of shingles of each line of ``a`` and the same of ``b``."""
    return Sets([*a, *b]).similarities(np.arange(len(a)), np.arange(len(a), 2 * len(a))) if a else np.zeros(0)


def _once(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def lines_of(docs: DataFrame) -> DataFrame:
    """document, doc_id, number (from 0), line and its digest for every line that is not blank."""
    # the key is taken before the lines are, or it would be computed for each of them
    keyed = docs.select(row_key("doc_id", "text").alias("document"), "doc_id", "text")
    lines = keyed.select("document", "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return lines.where(F.col("line").rlike(NOT_BLANK)).withColumn("digest", F.xxhash64("line"))


def similar_lines(docs: DataFrame, least: float) -> DataFrame:
    """(digest, component) of different lines linked by a similarity of at least ``least``."""
    lines = stored(lines_of(docs).select("digest", "line").distinct(), "different-lines")
    count, rows = shape(lines.count())

    def banded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "line", 120_000):
            keys = bands(batch.column("line").to_pylist(), count, rows).astype(np.uint64).view(np.int64)
            digests = np.repeat(batch.column("digest").to_numpy(), count)
            yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array(keys.ravel())], ["digest", "band"])

    alike = lines.mapInArrow(banded, "digest long, band long").withColumn("n", F.count("*").over(Window.partitionBy("band")))
    alike = stored(alike.where("n > 1").drop("n"), "line-candidates")
    texts = stored(joined_small(lines, stored(alike.select("digest").distinct(), "candidate-lines"), ["digest"]), "candidate-texts")
    return linked(alike, texts, least)


def _whole_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by unit, cut between units into tables of about SLICE characters, or a single larger unit."""
    rest = None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([*(rest.to_batches() if rest else []), *([batch] if batch else [])]) if rest or batch else None
        if not rows:
            continue
        unit = rows["unit"].to_numpy()
        ends = np.flatnonzero(np.append(unit[1:] != unit[:-1], batch is None)) + 1
        size = np.concatenate([[0], np.cumsum(pc.binary_length(rows["line"]).to_numpy().astype(np.int64) + 200)])
        start = 0
        while len(ends) and start < ends[-1]:
            end = ends[max(np.searchsorted(size[ends], size[start] + SLICE, "right") - 1, np.searchsorted(ends, start, "right"))]
            yield rows.slice(start, end - start)
            start = end
        rest = rows.slice(start)


def _compared(units: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between components that hold lines alike, for all lines of each unit of ``units`` (unit, digest, component)."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_units(batches):
            component = rows["component"].to_numpy()
            a, b = links_within(rows["line"].to_pylist(), rows["unit"].to_numpy(), component, least)
            yield pa.RecordBatch.from_arrays([pa.array(component[a]), pa.array(component[b])], ["a", "b"])

    rows = units.select("unit", "digest", "component").join(texts, "digest").repartition("unit").sortWithinPartitions("unit")
    return stored(rows.mapInArrow(compared, "a long, b long"), "line-links")


def _apart(alike: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``alike`` in bands whose lines are not all in one component.

    Added are the band's largest component, the number of blocks that its lines are dealt over, and the
    number of parts that those outside the largest component are dealt over."""
    members = joined_small(alike, lines, ["digest"])
    sums = members.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    largest = F.max_by(F.struct("component", "n", "size"), F.struct("n", "component")).alias("largest")
    sums = sums.groupBy("band").agg(largest, F.sum("n").alias("n"), F.sum("size").alias("size"), F.count("*").alias("different")).where("different > 1")
    needed = lambda n, size: F.greatest(F.ceil(n / BLOCK), F.ceil(size / CHARACTERS), F.lit(1)).cast("int")
    outside = needed(F.col("n") - F.col("largest.n"), F.col("size") - F.col("largest.size"))
    sums = sums.select("band", F.col("largest.component").alias("largest"), needed(F.col("n"), F.col("size")).alias("blocks"), outside.alias("parts"))
    return members.drop("size").join(sums, "band")


def linked(alike: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """(digest, component) of lines linked within the bands of ``alike`` (band, digest); ``texts`` has digest and line.

    In the end, any two lines of a band are in one component or were compared. Some of the bands come first, as they join most
    lines; the others need only lines that are still apart. A band of many lines is compared in blocks, and then
    the lines outside its largest component with every block."""
    at = lambda of: F.pmod(F.xxhash64("digest"), F.col(of)).cast("int")
    unit = F.xxhash64("band", "block", "part").alias("unit")
    lines = stored(texts.select("digest", F.col("digest").alias("component"), F.length("line").alias("size")), "line-components")
    for step in ("some bands", "all bands", "across blocks"):
        apart = _apart(alike.where(F.pmod("band", F.lit(FIRST)) == 0) if step == "some bands" else alike, lines)
        if step == "across blocks":
            apart = stored(apart.where("blocks > 1"), "lines-apart")
            members = apart.withColumn("block", at("blocks")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            outside = apart.where("component <> largest").withColumn("part", at("parts")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            apart = members.unionByName(outside)
        else:
            apart = apart.withColumn("block", at("blocks")).withColumn("part", F.lit(0))
        links = _compared(apart.select(unit, "digest", "component"), texts, least)
        if not links.isEmpty():
            joined = stored(components(links).toDF("component", "whole"), "joined-components")
            lines = joined_small(lines, joined, ["component"], "left").select("digest", F.coalesce("whole", "component").alias("component"), "size")
            lines = stored(lines, "line-components")
    return lines.select("digest", "component")


def without_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without the lines that an earlier line repeats, exactly or nearly.

    Added are n_lines (lines that are not blank) and n_removed; they replace columns of those
    names. Of every group of lines, linked by a Jaccard similarity of at least ``least``
    of their sets of runs of SHINGLE characters, the first stays: by doc_id, then by its place. Blank
    lines and the order of lines stay. NULL and empty texts have no lines and stay as they
    are; a document may lose all its lines, but no row is dropped. Rows that are equal in doc_id
    and text are one document and keep the same lines.

    Lines are candidates if a band of their MinHash signatures is equal. All candidates of a band are
    compared, over all their shingles, unless other links join them already. Links are joined to components. Each different line is treated once, so a line in a third of all documents costs no more."""
    groups = similar_lines(docs, least)
    spots = joined_small(lines_of(docs).drop("line"), groups, ["digest"], "left").withColumn("line_group", F.coalesce("component", "digest"))
    place = F.struct("doc_id", "document", "number")
    spots = stored(spots.select("document", "doc_id", "number", "line_group"), "line-places")
    repeated = spots.groupBy("line_group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    removed = spots.join(repeated, "line_group").where(place != F.col("first"))
    by_document = stored(removed.groupBy("document").agg(F.collect_set("number").alias("_removed")), "removed-lines")
    keyed = docs.drop("n_lines", "n_removed").withColumn("document", row_key("doc_id", "text"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("_removed", i)), "\n")
    return (
        joined_small(keyed, by_document, ["document"], "left").drop("document")
        .withColumn("n_lines", F.coalesce(F.size(F.filter(lines, lambda x: x.rlike(NOT_BLANK))), F.lit(0)))
        .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)))
        .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)).drop("_removed")
    )
