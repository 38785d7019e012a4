"""A language model of byte contexts of varying length, beside a model of single words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import in_slices, stored

#: Longest context, in bytes. Counts are of runs one byte longer.
DEPTH = 6
#: Times that a context must occur, whatever the number of texts.
LEAST = 10
#: Nats, times the context's count, that a longer context must gain over the next shorter one to be kept.
GAIN = 10.0
#: Contexts up to this length are bounded by the alphabet and built at once; longer ones are spread by their last SPREAD bytes.
SPREAD = 3
#: Runs of a task that builds longer contexts.
TASK = 500_000
#: Runs whose probabilities every executor holds, and the places of their table as a power of two.
FREQUENT, PLACES = 1_500_000, 22
#: Words whose counts every executor holds.
COMMON = 50_000
#: Words and runs counted in a task's memory before they are handed on.
HELD, HELD_RUNS = 200_000, 1_000_000
#: Bytes of text that a task takes up at a time, and rows that it hands on at a time.
SLICE, ROWS = 500_000, 100_000
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as bytes, a space after every word, and the text of every byte; -1 for DEPTH ends put before each text."""
    parts = [END * DEPTH + b" ".join(x) for x in texts]
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(parts), np.uint8)
    owner = np.repeat(np.arange(len(parts)), size)
    first = np.cumsum(size) - size
    owner[(first[:, None] + np.arange(DEPTH)).ravel()] = -1
    return data, owner


def runs(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run of DEPTH + 1 bytes that ends in each byte of a text, as a number, and that text."""
    run = np.zeros(len(data) - DEPTH, np.int64) if len(data) else np.zeros(0, np.int64)
    for i in range(DEPTH + 1):
        run = run << 8 | data[i : len(run) + i]
    inside = owner[DEPTH:] >= 0
    return run[inside], owner[DEPTH:][inside]


def lengthened(run: np.ndarray, n: np.ndarray, chance: np.ndarray, lengths: Iterable[int]) -> np.ndarray:
    """The probability of each run's last byte after contexts of more ``lengths``, from that after shorter ones.

    A context is kept if it occurs LEAST times and the gain of its own next-byte distribution over that of the next
    shorter one, weighted by its count, passes GAIN. Distributions are smoothed by that of the shorter context
    (Witten-Bell), at the root by one over all bytes. All runs of a context must be given together."""
    for length in lengths:
        pairs, pair = np.unique(run & (1 << 8 * length + 8) - 1, return_inverse=True)
        context = np.unique(pairs >> 8, return_inverse=True)[1]
        count, before = np.bincount(pair, n, len(pairs)), np.empty(len(pairs))
        before[pair] = chance
        total = np.bincount(context, count)
        own = count / np.maximum(total, 1)[context]
        gain = np.bincount(context, count * np.log(np.where(count > 0, own, before) / before))
        kept = (total >= LEAST) & (gain >= GAIN) if length else np.ones(len(total), bool)
        kinds = np.bincount(context, count > 0) if length else np.full(len(total), 256.0)
        after = (count + kinds[context] * before) / np.maximum(total + kinds, 1)[context]
        chance = np.where(kept[context], after, before)[pair]
    return chance


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (by hash) and of byte runs, summed up as far as a task's memory allows.

    Both have n, the count in training texts, and seen: for runs, the count in all texts."""
    words: Counter[bytes] = Counter()
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def rows(run: bool, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(columns[0]), ROWS):
            part = [pa.array(x[start : start + ROWS]) for x in columns]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part[0]), run)), *part], ["run", "key", "n", "seen"])

    def hashed() -> Iterator[pa.RecordBatch]:
        counts = np.fromiter(words.values(), np.int64, len(words))
        return rows(False, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64), counts, counts)

    def merged() -> tuple[np.ndarray, np.ndarray]:
        key, count = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order = np.argsort(key)
        key, count = key[order], count[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        return key[first], np.add.reduceat(count, first) if len(key) else count

    def summed(key: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        run, first = np.unique(key >> 1, return_index=True)
        return rows(True, run, np.add.reduceat(count * (key & 1), first), np.add.reduceat(count, first))

    for batch in in_slices(batches, "text", SLICE):
        texts = [tokens(x) for x in batch.column("text").to_pylist()]
        trained = batch.column("trained").to_numpy(zero_copy_only=False).astype(np.int64)
        for x in compress(texts, trained):
            words.update(x)
        if len(words) > HELD:
            yield from hashed()
            words.clear()
        run, owner = runs(*stream(texts))
        # the lowest bit tells training texts
        held.append(np.unique(run << 1 | trained[owner], return_counts=True))
        if sum(len(x) for x, _ in held) > HELD_RUNS:
            held.append(merged())
            if len(held[0][0]) > HELD_RUNS // 2:
                yield from summed(*held.pop())
    yield from hashed()
    if held:
        yield from summed(*merged())


def _chances(runs: DataFrame) -> DataFrame:
    """key, seen and chance (log10 probability of the last byte) of every run of ``runs`` (key, n, seen).

    All contexts of a run end in the same bytes, so those longer than the short ones are built side by side."""
    last = F.col("key").bitwiseAND((1 << 8 * SPREAD) - 1).alias("run")
    short = runs.groupBy(last).agg(F.sum("n").alias("n")).toPandas().sort_values("run")
    run = short["run"].to_numpy(np.int64)
    known = runs.sparkSession.sparkContext.broadcast((run, lengthened(run, short["n"].to_numpy(), np.full(len(run), 1 / 256), range(SPREAD))))

    def deeper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64()), ("seen", pa.int64())]))
        key, (run, chance) = rows["key"].to_numpy(), known.value
        start = chance[np.searchsorted(run, key & (1 << 8 * SPREAD) - 1)] if len(key) else np.zeros(0)
        found = np.log10(lengthened(key, rows["n"].to_numpy(), start, range(SPREAD, DEPTH + 1))) if len(key) else start
        yield from rows.select(["key", "seen"]).append_column("chance", pa.array(found, pa.float64())).to_batches(100_000)

    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * SPREAD) - 1)
    spread = runs.select("key", "n", "seen").repartition(runs.count() // TASK + 1, context)
    return stored(spread.mapInArrow(deeper, "key long, seen long, chance double"), "run-chances")


def _place(run: np.ndarray) -> np.ndarray:
    return (run.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACES)).astype(np.int64)


def _frequent(chances: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent runs and their chances, in order of frequency."""
    level = F.floor(F.log2("seen") * 8)
    least, n = 1 << 20, 0
    for r in sorted(chances.groupBy(level.alias("level")).count().collect(), reverse=True):
        n += r["count"]
        if n > FREQUENT:
            break
        least = r["level"]
    held = chances.where(level >= least).select("key", F.col("chance").cast("float"), "seen").toArrow()
    order = np.argsort(held["seen"].to_numpy())
    return held["key"].to_numpy()[order], held["chance"].to_numpy()[order]


def _placed(run: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs and chances by place. Of runs with the same place, the most frequent has it."""
    runs, chances, place = np.full(1 << PLACES, -1, np.int64), np.zeros(1 << PLACES, np.float32), _place(run)
    runs[place], chances[place] = run, chance
    return runs, chances


def score(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id with scores of every row of ``docs`` (doc_id, text) by models of the rows where ``training`` holds.

    Tokens are the words of the text in lower case (A-Z only) and one end. Returned are n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (log10 probability by word
    counts with add-0.1 smoothing) and score (log10 probability by the suffix tree, of the
    words' bytes, a space after each, and the end). NULL counts as the empty text.

    All training texts are counted. The tree grows with them: it is a stored table of the probability
    of every run of bytes. Each executor holds the FREQUENT most frequent runs and the COMMON most
    frequent words; all others are joined."""
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce(training, F.lit(False)).alias("trained"))
    counts = texts.mapInArrow(_counted, "run boolean, key long, n long, seen long").groupBy("run", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    counts = stored(counts, "language-counts")
    chances = _chances(counts.where("run"))
    words = counts.where("not run").select("key", "n")
    summed = words.agg(F.sum("n"), F.count("*")).first()
    total, different = summed[0] or 0, summed[1]
    common = words.orderBy(F.desc("n"), "key").limit(COMMON).toPandas()
    model = spark.sparkContext.broadcast((_frequent(chances), dict(zip(common["key"].tolist(), common["n"].tolist(), strict=True))))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, chance), known = _placed(*model.value[0]), model.value[1]
        logs: dict[bytes, float | None] = {}
        row = TaskContext.get().partitionId() << 36
        digest = lambda w: xxhash.xxh64_intdigest(w) - (xxhash.xxh64_intdigest(w) >> 63 << 64)
        for batch in in_slices(batches, "text", SLICE):
            texts = [tokens(x) for x in batch.column("text").to_pylist()]
            if len(logs) > HELD:
                logs.clear()
            for w in set().union(*texts).difference(logs):
                n = known.get(digest(w))
                logs[w] = None if n is None else math.log10(n + 0.1)
            found = [[logs[w] for w in x] for x in texts]
            rare = [[digest(w) for w, n in zip(x, y, strict=True) if n is None] for x, y in zip(texts, found, strict=True)]
            run, owner = runs(*stream(texts))
            place = _place(run)
            held = frequent[place] == run
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~held], minlength=len(texts)))])
            columns = {
                "row": pa.array(range(row, row + len(texts)), pa.int64()), "doc_id": batch.column("doc_id"), "n_tokens": pa.array(map(len, texts), pa.int64()),
                "common": pa.array([math.fsum(n for n in y if n is not None) for y in found], pa.float64()), "rare": pa.array(rare, pa.list_(pa.int64())),
                "score": pa.array(np.bincount(owner[held], chance[place[held]], len(texts)).astype(np.float64)), "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(run[~held])),
            }
            row += len(texts)
            yield pa.RecordBatch.from_pydict(columns)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    parts = stored(docs.select("doc_id", "text").mapInArrow(scored, f"row long, doc_id {doc_id}, n_tokens long, common double, rare array<long>, score double, runs array<long>"), "language-scores")
    unknown = math.log10(0.1)
    rare = parts.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(F.sum(F.coalesce(F.log10(F.col("n") + 0.1), F.lit(unknown))).alias("rare_sum"), F.sum(F.col("n").isNull().cast("long")).alias("new"))
    others = parts.select("row", F.explode("runs").alias("key")).join(chances.select("key", "chance"), "key").groupBy("row").agg(F.sum("chance").alias("others"))
    each = math.log10(total + 0.1 * (different + 1))
    return parts.drop("rare", "runs").join(rare, "row", "left").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.coalesce("new", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("others", F.lit(0.0))).alias("score"),
    )
