"""Quality of texts: word vectors by random indexing, pooled per document, and a small calibrated network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.shared import in_slices

#: Length of a word vector, and words that are told apart: others share a vector by their hash.
#: Both are fixed, so the vectors take 4 MB whatever the corpus holds.
SIZE, WORDS = 32, 1 << 15
#: Neighbours on each side that make up the context of a word.
WINDOW = 2
#: Labelled documents of each class that the network is fitted on at most.
SAMPLE = 20_000
#: Numbers that describe a text: mean and spread of its word vectors, and the closeness of neighbours at each distance.
POOLED = 2 * SIZE + WINDOW
#: Hidden units, steps, and the share of the sample kept back for calibration (one in so many).
HIDDEN, STEPS, KEPT_BACK = 24, 600, 5
#: Score without any label; labels of a single class move it towards them.
PRIOR = 0.9
#: Tokens computed at a time, and characters of a text that are read at a time.
TOKENS, PIECE = 100_000, 1_000_000

_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
_SPACE = re.compile(r"\s")


class _Numbers(dict):
    """The number of every token; all runs of digits have one."""

    def __missing__(self, token: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        number = self[token] = zlib.crc32(b"0" if token.isdigit() else token.encode("utf-8", "surrogatepass")) % WORDS
        return number


def _tokens(texts: list[str | None], numbers: _Numbers) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all tokens, text after text, and the tokens of each text."""
    found, sizes = [], []
    for text in texts:
        start, size = 0, 0
        while text and start < len(text):
            # long texts are cut between tokens
            cut = _SPACE.search(text, start + PIECE)
            end = cut.end() if cut else len(text)
            ids = np.array([numbers[x] for x in _TOKEN.findall(text[start:end])], np.int32)
            found.append(ids)
            start, size = end, size + len(ids)
        sizes.append(size)
    return np.concatenate([np.zeros(0, np.int32), *found]), np.array(sizes, np.int64)


def index_vectors() -> np.ndarray:
    """A sparse vector of -1, 0 and 1 for every word, and zeros for the gap between texts."""
    drawn = np.random.default_rng(11).choice(np.array([-1, 0, 1], np.int16), (WORDS + 1, SIZE), p=[0.125, 0.75, 0.125])
    drawn[WORDS] = 0
    return drawn


def contexts(words: np.ndarray, sizes: np.ndarray, index: np.ndarray, sums: np.ndarray) -> None:
    """Add to the ``sums`` of every word the index vectors of its neighbours in the same text."""
    gap = np.full(WINDOW, WORDS, np.int32)
    row = np.concatenate([gap, *(x for part in np.split(words, np.cumsum(sizes)[:-1]) for x in (part, gap))])
    for start in range(WINDOW, len(row) - WINDOW, TOKENS):
        end = min(start + TOKENS, len(row) - WINDOW)
        vectors = index[row[start - WINDOW : end + WINDOW]]
        near = sum(vectors[i : i + end - start] for i in range(2 * WINDOW + 1) if i != WINDOW)
        for i in range(SIZE):
            sums[:, i] += np.bincount(row[start:end], near[:, i], WORDS + 1).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for every word from its contexts in all texts, with its own index vector for what sets it apart."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums, numbers = index_vectors(), np.zeros((WORDS + 1, SIZE), np.int64), _Numbers()
        for batch in in_slices(batches, "text", PIECE):
            contexts(*_tokens(batch.column("text").to_pylist(), numbers), index, sums)
        met = np.flatnonzero(sums[:WORDS].any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, sums[met].T)], ["word", *names])

    names = [f"s{i}" for i in range(SIZE)]
    totals = docs.select("text").mapInArrow(summed, ", ".join(f"{x} long" for x in ["word", *names])).groupBy("word").agg(*(F.sum(x).alias(x) for x in names)).toArrow()
    out = np.zeros((WORDS, SIZE))
    out[totals.column("word").to_numpy()] = np.stack([totals.column(x).to_numpy() for x in names], axis=1)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    return (unit(out) + unit(index_vectors()[:WORDS].astype(float))).astype(np.float32)


def pooled(texts: list[str | None], vectors: np.ndarray, numbers: _Numbers) -> np.ndarray:
    """Mean and spread of the word vectors of every text, and how close those of neighbours are; zeros for a text without words."""
    words, sizes = _tokens(texts, numbers)
    document, sums, squares = np.repeat(np.arange(len(sizes)), sizes), np.zeros((len(sizes), SIZE)), np.zeros((len(sizes), SIZE))
    close = np.zeros((len(sizes), WINDOW))
    for start in range(0, len(words), TOKENS):
        own, v = document[start : start + TOKENS], vectors[words[start : start + TOKENS]]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        sums[own[first]] += np.add.reduceat(v, first)
        squares[own[first]] += np.add.reduceat(v * v, first)
        for i in range(1, WINDOW + 1):
            close[:, i - 1] += np.bincount(own[i:], np.einsum("ij,ij->i", v[i:], v[:-i]) * (own[i:] == own[:-i]), len(sizes))
    count = np.maximum(sizes, 1)[:, None]
    mean = sums / count
    return np.concatenate([mean, np.sqrt(np.maximum(squares / count - mean * mean, 0)), close / count], axis=1)


@dataclass
class Classifier:
    """Word vectors and the network on top of them. ``temperature`` divides its output before it becomes a chance."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    #: Weights and offsets of the hidden layer, then of the output; None: every text has the chance ``prior``.
    layers: list[np.ndarray] | None
    temperature: float = 1.0
    prior: float = PRIOR

    def output(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((x - self.centre) / self.scale @ w + b) @ v + c

    def chances(self, texts: list[str | None], numbers: _Numbers) -> np.ndarray:
        if self.layers is None:
            return np.full(len(texts), self.prior)
        return _chance(self.output(pooled(texts, self.vectors, numbers)) / self.temperature)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(vectors: np.ndarray, x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> Classifier:
    """A network fitted to pooled vectors, and a temperature fitted to a part of them that it hasn't seen.

    ``weight`` says how many labelled documents each row stands for."""
    if len(set(good.tolist())) < 2:
        return Classifier(vectors, np.zeros(POOLED), np.ones(POOLED), None, prior=float((weight @ good + PRIOR) / (weight.sum() + 1)))
    rng = np.random.default_rng(5)
    # a fifth of each class is kept back, if it has that many
    back = np.zeros(len(good), bool)
    for label in (0, 1):
        rows = rng.permutation(np.flatnonzero(good == label))
        back[rows[: len(rows) // KEPT_BACK]] = True
    seen = x[~back]
    model = Classifier(vectors, seen.mean(axis=0), seen.std(axis=0) + 1e-3, [rng.standard_normal((POOLED, HIDDEN)) / np.sqrt(POOLED), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    inputs, y, share = (seen - model.centre) / model.scale, good[~back], weight[~back] / weight[~back].sum()
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    for step in range(1, STEPS + 1):
        w, b, v, c = model.layers
        hidden = np.tanh(inputs @ w + b)
        error = share * (_chance(hidden @ v + c) - y)
        below = error[:, None] * v * (1 - hidden**2)
        slopes = [inputs.T @ below + 1e-3 * w, below.sum(axis=0), hidden.T @ error + 1e-3 * v, error.sum(keepdims=True)]
        for value, slope, (first, second) in zip(model.layers, slopes, moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            value -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    rest = back if len(set(good[back].tolist())) == 2 else ~back
    out, y, share = model.output(x[rest]), good[rest], weight[rest]
    loss = lambda t: -(share * np.log(np.where(y == 1, _chance(out / t), _chance(-out / t)) + 1e-12)).sum()
    model.temperature = float(min(np.geomspace(1, 16, 61), key=loss))
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """A classifier with word vectors from all ``docs`` and a network from at most ``sample`` labelled ones of each class.

    labels: doc_id and quality (0 or 1; rows with a NULL are left out, and 0 wins over 1)."""
    vectors = word_vectors(docs)
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    total = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("quality = 1").orderBy(*order).limit(sample).union(known.where("quality = 0").orderBy(*order).limit(sample))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        for batch in in_slices(batches, "text", PIECE):
            x = pooled(batch.column("text").to_pylist(), shared.value, numbers)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("quality", T.IntegerType()), T.StructField("x", T.ArrayType(T.DoubleType()))])
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("quality", F.col("quality").cast("int"))), "doc_id").select("doc_id", "quality", "text")
    rows = labelled.mapInArrow(features, schema).toArrow().sort_by("doc_id")
    good = rows.column("quality").to_numpy().astype(np.int64)
    x = np.array(rows.column("x").to_pylist(), float).reshape(len(good), POOLED)
    return fit(vectors, x, good, np.array([total[y] / min(total[y], sample) for y in good.tolist()]))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """The rows of ``docs`` with ``score``, the chance that a text is good. A column of that name is replaced.

    NULL and empty texts get the score of a text without words. Without labels, or with labels of
    one class, all texts have the same score: PRIOR, moved towards that class by each label."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        for batch in in_slices(batches, "text", PIECE):
            chances = shared.value.chances(batch.column("text").to_pylist(), numbers)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
