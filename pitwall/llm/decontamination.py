"""Benchmark passages inside documents, found by winnowed fingerprints and extended word by word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.shared import in_slices, row_key, stored

#: Bits of the filter that holds which benchmark fingerprints exist: 2 MB on every executor, whatever the benchmark's size.
FILTER_BITS = 24
PRIME = 0x9E3779B97F4A7C15
#: A letter in lower case for A-Z; a digit, a letter or a byte of a non-ASCII character as itself; 0 for what parts words.
WORD_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


class Words(NamedTuple):
    """The words of a batch of texts: a hash and the text's number for each, and where each text's words begin."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, PRIME, np.uint64))


def words(texts: pa.Array) -> Words:
    """The words of texts in lower case, hashed where they lie: no word becomes a Python object."""
    if not len(texts):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64))
    texts = texts.cast(pa.large_string()).fill_null("")
    # one byte that parts words goes before every text, so none runs into the next
    joined = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[: ends[-1]]
    byte = WORD_BYTE[data]
    edge = np.flatnonzero(np.diff((byte > 0).view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    start, end = edge[::2], edge[1::2]
    # a word is a polynomial of its bytes: the difference of two running sums, weighted from the word's end
    inverse = np.uint64(pow(PRIME, -1, 2**64))
    power = _powers(len(byte) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte.astype(np.uint64) * power[:-1])])
    shift = np.cumprod(np.full(len(byte) + 1, inverse, np.uint64))
    hashes = _mixed((total[end] - total[start]) * shift[start] + (end - start).astype(np.uint64))
    text = np.searchsorted(ends[1:], start, side="right")
    return Words(hashes, text, np.searchsorted(text, np.arange(len(texts) + 1)))


def grams(w: Words, k: int) -> np.ndarray:
    """A hash for every k consecutive words; those that run into the next text are marked by 0."""
    n = len(w.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = _mixed(out * np.uint64(PRIME) + w.hashes[i : i + n])
    out = np.maximum(out, np.uint64(1))
    out[w.text[:n] != w.text[k - 1 :]] = 0
    return out


def winnowed(w: Words, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes kept: the rightmost least k-gram of every ``window`` consecutive ones of one text."""
    h = grams(w, k)
    n = len(h) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), h[:0]
    best, at = h[:n].copy(), np.arange(n)
    for i in range(1, window):
        less = h[i : i + n] <= best
        best = np.where(less, h[i : i + n], best)
        at = np.where(less, np.arange(i, i + n), at)
    kept = np.unique(at[best > 0])
    return kept, h[kept]


def spans(doc: np.ndarray, item: np.ndarray, pairs: Iterable[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """Word ranges of ``doc`` equal to at least ``least`` consecutive words of ``item``, grown from shared positions."""
    found: list[tuple[int, int]] = []
    done: dict[int, int] = {}  # where the last span on a diagonal ends
    for i, j in sorted(pairs):
        if i < done.get(i - j, -1):
            continue
        back, ahead = min(i, j), min(len(doc) - i, len(item) - j)
        differs = np.flatnonzero(doc[i - back : i][::-1] != item[j - back : j][::-1])
        start = i - (differs[0] if len(differs) else back)
        differs = np.flatnonzero(doc[i : i + ahead] != item[j : j + ahead])
        end = i + (differs[0] if len(differs) else ahead)
        done[i - j] = max(end, i + 1)
        if end - start >= least:
            found.append((int(start), int(end)))
    return found


def _listed(w: Words, keep: np.ndarray, at: np.ndarray, h: np.ndarray) -> pa.Array:
    """Fingerprints as a list of (h, at) for each text, ``at`` counted from the text's first word."""
    at, h = at[keep], h[keep]
    order = np.argsort(at, kind="stable")
    at, h = at[order], h[order]
    text = w.text[at]
    offsets = np.searchsorted(text, np.arange(len(w.first))).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(h.view(np.int64)), pa.array((at - w.first[text]).astype(np.int32))], ["h", "at"])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


FINGERPRINTS = T.ArrayType(T.StructType([T.StructField("h", T.LongType()), T.StructField("at", T.IntegerType())]))


def _selected(w: Words, span: int, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that any shared run of ``span`` words has in common; for ``short`` items, every run of their length."""
    k = (span + 1) // 2
    chosen = [winnowed(w, k, span - k + 1), *(winnowed(w, n, 1) for n in short)]
    return np.concatenate([x[0] for x in chosen]), np.concatenate([x[1] for x in chosen])


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """The rows of ``docs`` with what they share with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z in lower case. A
    window is ``span`` consecutive words of an item, or all of a shorter one. Added are
    n_words, hit_spans (start and end of the word ranges inside occurrences of a window, merged
    and in order), n_hit (words in them) and item_ids (items with an occurring window, sorted).
    They replace columns of those names. NULL texts have no words; repeated rows stay.

    Winnowing keeps the least hash of every few consecutive k-grams, chosen so that every
    shared run of ``span`` words has a kept fingerprint in common. A filter of fixed size
    drops the documents' fingerprints that no item has, the others are joined, and documents
    with a match are compared word by word with the items they met. Only those documents'
    texts are shuffled, once."""
    items = stored(benchmark.select("item_id", "text"), "benchmark")

    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(words(batch.column(0)).first))], ["n"])

    short = [x.n for x in items.select("text").mapInArrow(lengths, "n long").where(f"n > 0 and n < {span}").distinct().collect()]

    def item_prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            w = words(batch.column(1))
            size = np.diff(w.first)
            at, h = winnowed(w, (span + 1) // 2, span - (span + 1) // 2 + 1)
            for n in short:
                more, hashes = winnowed(w, n, 1)
                whole = size[w.text[more]] == n
                at, h = np.append(at, more[whole]), np.append(h, hashes[whole])
            yield pa.RecordBatch.from_arrays([*batch.columns, _listed(w, np.ones(len(at), bool), at, h)], ["item_id", "item", "prints"])

    id_type = benchmark.schema["item_id"].dataType
    item_schema = T.StructType().add("item_id", id_type).add("item", "string").add("prints", FINGERPRINTS)
    known = stored(items.mapInArrow(item_prints, item_schema).select("item_id", "item", F.explode("prints").alias("p")).select("item_id", "item", "p.h", F.col("p.at").alias("item_at")), "benchmark-fingerprints")

    # at most 2^FILTER_BITS numbers, whatever the benchmark's size
    slot = F.shiftrightunsigned("h", 64 - FILTER_BITS).cast("int")
    bits = np.zeros(2**FILTER_BITS, bool)
    bits[known.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    exists = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def doc_prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            w = words(batch.column("text"))
            at, h = _selected(w, span, short)
            slots = (h >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            keep = (exists.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
            prints = _listed(w, keep, at, h)
            clean = np.diff(prints.offsets.to_numpy()) == 0
            suspect = batch.column("text").take(pa.array(np.arange(len(clean)), mask=clean))
            yield pa.RecordBatch.from_arrays([batch.column("_key"), suspect, pa.array(np.diff(w.first)), prints], ["_key", "text", "n_words", "prints"])

    print_schema = T.StructType().add("_key", "binary").add("text", "string").add("n_words", "long").add("prints", FINGERPRINTS)
    docs = docs.drop("n_words", "hit_spans", "n_hit", "item_ids").withColumn("_key", row_key("doc_id", "text"))
    printed = stored(docs.select("_key", "text").mapInArrow(doc_prints, print_schema), "document-fingerprints")
    suspects = printed.where(F.size("prints") > 0)
    met = suspects.select("_key", F.explode("prints").alias("p")).select("_key", "p.h", "p.at").join(known, "h")
    by_item = met.groupBy("_key", "item_id", "item").agg(F.collect_set(F.struct("at", "item_at")).alias("at"))
    by_doc = by_item.groupBy("_key").agg(F.collect_list(F.struct("item_id", "item", "at")).alias("items"))

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            docs_words, rows = words(batch.column("text")), []
            for n, (key, found) in enumerate(zip(batch.column("_key").to_pylist(), batch.column("items").to_pylist(), strict=True)):
                own = docs_words.hashes[docs_words.first[n] : docs_words.first[n + 1]]
                theirs = words(pa.array([x["item"] for x in found], pa.string()))
                hit, ids = np.zeros(len(own) + 2, bool), set()
                for m, x in enumerate(found):
                    item = theirs.hashes[theirs.first[m] : theirs.first[m + 1]]
                    for start, end in spans(own, item, [(p["at"], p["item_at"]) for p in x["at"]], min(span, len(item))):
                        hit[start + 1 : end + 1] = True
                        ids.add(x["item_id"])
                edge = np.flatnonzero(np.diff(hit.view(np.int8))).tolist()
                rows.append({"_key": key, "hit_spans": [{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2], strict=True)], "item_ids": list(ids)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("_key", pa.binary()), ("hit_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("item_ids", pa.list_(batch.schema.field("items").type.value_type.field("item_id").type))]))

    span_type = T.ArrayType(T.StructType().add("start", "long").add("end", "long"))
    result = T.StructType().add("_key", "binary").add("hit_spans", span_type).add("item_ids", T.ArrayType(id_type))
    hits = suspects.select("_key", "text").join(by_doc, "_key").mapInArrow(extend, result).dropDuplicates(["_key"])
    found = stored(printed.select("_key", "n_words").distinct().join(hits, "_key", "left"), "hits")
    return (
        docs.join(found, "_key").drop("_key")
        .withColumn("hit_spans", F.coalesce("hit_spans", F.array().cast(span_type)))
        .withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]))
        .withColumn("item_ids", F.sort_array(F.coalesce("item_ids", F.array().cast(T.ArrayType(id_type)))))
    )
