"""How far the vocabularies of sources lie apart, by segment trees over term counts that share equal nodes."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import stored

#: Documents of a language that a term must be in to be kept.
LEAST_DOCUMENTS = 30
#: Added to every count, and the scale of the smoothed shares, which are whole numbers.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Terms of one segment tree on average; a language has as many trees as it needs.
WIDTH = 1024
#: Different terms that a task counts before it hands them on, and bytes of a text that are read at a time.
HELD, PIECE = 300_000, 1_000_000

# On UTF-8 bytes: ASCII letters and all bytes of other characters. lower() on bytes changes A-Z alone.
_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_BREAK = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")


class Divergence(NamedTuple):
    """``pairs``: lang, source, other, value. ``terms``: lang, source, term, n, share, lang_share."""

    pairs: DataFrame
    terms: DataFrame


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text cut after PIECE bytes or more, never within a term."""
    start = 0
    while start < len(text):
        found = _BREAK.search(text, start + PIECE)
        end = found.end() if found else len(text)
        yield text[start:end]
        start = end


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms and documents with them, summed up by group for as many documents as fit."""
    n: dict = defaultdict(Counter)
    docs: dict = defaultdict(Counter)
    held = 0

    def emptied() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in n.items():
            terms, size = list(counts), len(counts)
            columns = [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(terms, pa.binary()).cast(pa.string())]
            numbers = [pa.array(list(counts.values()), pa.int64()), pa.array([docs[lang, source][x] for x in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + numbers, ["lang", "source", "term", "n", "docs"])
        n.clear()
        docs.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text"), strict=True):
            group, met = n[lang, source], set()
            before = len(group)
            for piece in _pieces(text.as_buffer().to_pybytes().lower()):
                terms = _TERM.findall(piece)
                group.update(terms)
                met.update(terms)
            docs[lang, source].update(met)
            held += len(group) - before
            if held > HELD:
                yield from emptied()
                held = 0
    yield from emptied()


def smoothed(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / total), exact for totals up to 9e15: a division by hand, three digits at a time."""
    out, rest = np.divmod(count + SMOOTHING, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


class Trees:
    """Binary trees over the rows of a table of counts. Equal subtrees are one node, whichever row or place they are in.

    ``levels`` holds the left and right child of every node, from the leaves' parents up to
    the roots; ``counts`` holds the leaves' values and ``roots`` the root of every row.
    Places beyond the last term hold the count -1, which costs nothing."""

    def __init__(self, table: np.ndarray) -> None:
        filled = np.full((len(table), 1 << max(table.shape[1] - 1, 0).bit_length()), -1, np.int64)
        filled[:, : table.shape[1]] = table
        self.counts, nodes = np.unique(filled, return_inverse=True)
        nodes, self.levels = nodes.reshape(filled.shape), []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            both, parents = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((both // size, both % size))
            nodes = parents.reshape(len(table), -1)
        self.roots = nodes[:, 0]

    def distances(self, row: int, others: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """The summed difference of smoothed shares between one row and each of the others.

        Both trees of a pair are walked down together. Node pairs that meet again, anywhere in
        the trees, are counted instead of walked again, so each is priced once."""
        pair, a, b = np.arange(len(others)), np.repeat(self.roots[row], len(others)), self.roots[others]
        times = np.ones(len(others), np.int64)
        for left, right in reversed(self.levels):
            pair, times = np.tile(pair, 2), np.tile(times, 2)
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            size = max(int(a.max()), int(b.max())) + 1
            keys, same = np.unique((pair * size + a) * size + b, return_inverse=True)
            # counts stay far below 2 ** 53, so sums in double precision are exact
            times = np.bincount(same, times).astype(np.int64)
            pair, a, b = keys // (size * size), keys // size % size, keys % size
        real = self.counts[a] >= 0
        pair, a, b, times = pair[real], a[real], b[real], times[real]
        price = np.abs(smoothed(self.counts[a], totals[row]) - smoothed(self.counts[b], totals[others][pair]))
        out = np.zeros(len(others), np.int64)
        np.add.at(out, pair, price * times)
        return out


def _priced(table: pa.Table) -> pa.Table:
    """All pairs of sources of a language over the terms of one tree.

    Rows without a place name a source and its total; the others hold a count."""
    place = table.column("place").to_numpy()
    named = np.flatnonzero(place < 0)
    sources, totals = table.column("source").take(named).to_pylist(), table.column("total").to_numpy()[named]
    number = {x: i for i, x in enumerate(sources)}
    counts = np.zeros((len(sources), place.max() + 1), np.int64)
    held = np.flatnonzero(place >= 0)
    counts[[number[x] for x in table.column("source").take(held).to_pylist()], place[held]] = table.column("n").to_numpy()[held]
    trees, every = Trees(counts), np.arange(len(sources))
    first, second, values = [], [], []
    for row in range(len(sources) - 1):
        others = every[row + 1 :]
        first.append(np.repeat(row, len(others)))
        second.append(others)
        values.append(trees.distances(row, others, totals))
    joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    names = pa.array(sources, pa.string())
    lang = pa.array([table.column("lang")[0].as_py()] * sum(map(len, values)), pa.string())
    return pa.table({"lang": lang, "a": names.take(pa.array(joined(first))), "b": names.take(pa.array(joined(second))), "value": joined(values)})


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({count} + {SMOOTHING} as decimal(20, 0))) div cast({total} as decimal(20, 0))")


def divergence(docs: DataFrame) -> Divergence:
    """Compare the sources of each language by the shares of their terms.

    docs: text, lang, source; NULLs are read as ''. A term is a run of letters and characters
    beyond ASCII, with A-Z lower-cased; a language keeps those in LEAST_DOCUMENTS of its rows
    or more. Every source has a smoothed share of each kept term, in parts of SCALE.

    ``pairs`` has both directions of every two sources of a language with the summed difference
    of their shares; 0 if the language keeps no term. ``terms`` has the kept terms that occur in
    a source, with its share and that of the whole language. An empty table gives none."""
    docs = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text")))
    found = docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # one shuffle serves both sums: those of a source and those of the language
    of_term = Window.partitionBy("lang", "term")
    counts = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select("lang", "term", "source", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"))
    kept = stored(counts.where(F.col("docs") >= LEAST_DOCUMENTS), "kept-terms")

    # terms in about as many documents share trees: their counts are alike, and so are subtrees
    terms = kept.groupBy("lang", "term").agg(F.first("docs").alias("docs"), F.first("lang_n").alias("lang_n")).withColumn("band", F.floor(F.log2("docs")))
    bands = terms.groupBy("lang", "band").agg(F.count("*").alias("size"))
    tree = F.struct("band", F.pmod(F.xxhash64("term"), 1 + F.floor(F.col("size") / WIDTH)).alias("slot"))
    placed = terms.join(bands, ["lang", "band"]).withColumn("tree", tree)
    in_tree = Window.partitionBy("lang", "tree").orderBy(F.desc("docs"), "term")
    placed = stored(placed.select("lang", "term", "tree", (F.row_number().over(in_tree) - 1).alias("place")), "placed-terms")

    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    smooth = SMOOTHING * F.col("terms")
    groups = stored(groups.select("lang", "source", (F.coalesce("total", F.lit(0)) + smooth).alias("total"), (F.col("lang_total") + smooth).alias("lang_total")), "groups")

    names = placed.select("lang", "tree").distinct().join(groups, "lang").select("lang", "tree", "source", F.lit(-1).alias("place"), F.lit(0).cast("long").alias("n"), "total")
    leaves = kept.join(placed, ["lang", "term"]).select("lang", "tree", "source", "place", "n", F.lit(0).cast("long").alias("total"))
    priced = names.union(leaves).groupBy("lang", "tree").applyInArrow(_priced, "lang string, a string, b string, value long")
    sums = priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", "b", "a", "value")).toDF("lang", "source", "other", "value")
    without = groups.where("total is null").select("lang", "source")
    unpriced = without.join(without.withColumnRenamed("source", "other"), "lang").where("source <> other").withColumn("value", F.lit(0).cast("long"))
    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"))
    return Divergence(stored(both, "source-distances").union(unpriced.select("lang", "source", "other", "value")), shares)


def report(found: Divergence, most_terms: int = 50) -> DataFrame:
    """lang, source, part, item, value, rank: for every source, the other sources by their distance
    (part ``pair``), and the terms that it uses more than its language does (part ``term``), the
    first ``most_terms``. Equal values rank by item."""
    pairs = found.pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    excess = F.col("share") - F.col("lang_share")
    terms = found.terms.where(excess > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= most_terms))
