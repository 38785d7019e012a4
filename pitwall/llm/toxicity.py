"""Toxic spans tagged by a linear-chain conditional random field, summed up to scores of documents."""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.shared import in_slices

#: Labelled documents of each class that the model is fitted on at most.
SAMPLE = 1500
#: Tokens of a chain; a longer text is cut into several.
CHAIN = 64
#: Share of the toxic documents that an offending word or beginning must be in at least, and its least log odds ratio.
SEEN, ODDS = 0.03, 2.0
#: Letters of a word's beginning, which is a feature where the word itself is none; derived words often share it.
BEGINNING = 4
#: Least chance of a word that counts towards the score of its document.
LIKELY = 0.2
#: Chains with and without offending words that the weights are fitted on at most, and steps.
CHAINS, STEPS = 2000, 50
WORD = re.compile(r"[^\W\d_]+")
#: Log odds of a toxic text while nothing tells toxic texts from clean ones.
CLEAN = -3.0


def lowered(text: str) -> str:
    """Lower case with every character in its place: the few that would become two stay as they are."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(x if len(x) == 1 else c for c in text for x in [c.lower()])


def _chains(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers laid out as rows of at most CHAIN tokens, each of one document, and which places are filled."""
    rows = -(-sizes // CHAIN)
    first = np.cumsum(rows) - rows
    at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, place = np.repeat(first, sizes) + at // CHAIN, at % CHAIN
    out, filled = np.zeros((rows.sum(), CHAIN), np.int32), np.zeros((rows.sum(), CHAIN), bool)
    out[row, place], filled[row, place] = words, True
    return out, filled


@dataclass
class Tagger:
    """Weights of a two-state chain: of words or their beginnings, of their neighbours, and of changes from state to state."""

    words: dict[str, int]
    own: np.ndarray
    near: np.ndarray
    change: np.ndarray
    #: Intercept and weights of a document's features.
    score: np.ndarray

    def emission(self, x: np.ndarray) -> np.ndarray:
        out = self.own[x]
        out[:, 1:] += self.near[x[:, :-1]]
        out[:, :-1] += self.near[x[:, 1:]]
        return out

    def marginals(self, x: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: the chance that a token is toxic, and of each pair of neighbouring states."""
        e = np.exp(np.clip(np.where(filled, self.emission(x), -30), -30, 30))
        t = np.exp(self.change)
        n, size = x.shape
        ahead, back = np.empty((size, n, 2)), np.ones((size, n, 2))
        ahead[0] = np.stack([np.ones(n), e[:, 0]], axis=1)
        ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
        for i in range(1, size):
            ahead[i] = ahead[i - 1] @ t
            ahead[i, :, 1] *= e[:, i]
            ahead[i] /= ahead[i].sum(axis=1, keepdims=True)
        for i in range(size - 2, -1, -1):
            later = back[i + 1].copy()
            later[:, 1] *= e[:, i + 1]
            back[i] = later @ t.T
            back[i] /= back[i].sum(axis=1, keepdims=True)
        both = ahead * back
        toxic = (both[..., 1] / both.sum(axis=2)).T
        later = back[1:].copy()
        later[..., 1] *= e.T[1:]
        pairs = ahead[:-1, :, :, None] * t * later[:, :, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return toxic * filled, pairs.transpose(1, 0, 2, 3)

    def numbers(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word (0: not known) and the words of each text."""
        known = self.words.get
        found = [[known(w) or known(w[:BEGINNING] + "-", 0) for w in WORD.findall(lowered(x or ""))] for x in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((n for x in found for n in x), np.int32, sizes.sum()), sizes

    def tag(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The chance of every word to be toxic, text after text, and the words of each text."""
        words, sizes = self.numbers(texts)
        x, filled = _chains(words, sizes)
        # full chains in which no word has a weight of its own are all alike
        own = np.flatnonzero((x > 0).any(axis=1) | ~filled[:, -1])
        out = np.tile(self.marginals(np.zeros((1, CHAIN), np.int32), np.ones((1, CHAIN), bool))[0], (len(x), 1))
        out[own] = self.marginals(x[own], filled[own])[0]
        return out[filled], sizes


def features(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per document: 1, the chance that any word is toxic, and the logarithm of one more than the toxic words expected."""
    document = np.repeat(np.arange(len(sizes)), sizes)
    chances = np.where(chances >= LIKELY, chances, 0)
    clean = np.bincount(document, np.log1p(-np.minimum(chances, 1 - 1e-6)), len(sizes))
    return np.stack([np.ones(len(sizes)), 1 - np.exp(clean), np.log1p(np.bincount(document, chances, len(sizes)))], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton's method with a weak penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.01 * w
        w += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.01 * np.eye(len(w)), slope)
    return w


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> Tagger:
    """A tagger from labelled documents.

    Their tokens are labelled first: a word of a toxic document is toxic if it, or its
    beginning, is in a much larger share of toxic documents than of clean ones; every other
    token is clean. Without documents of both classes, every text scores as clean. ``weight`` says how many labelled documents a sampled one stands for."""
    # near copies of a document count once, or their rare words would look telling
    seen, n, met = {0: Counter(), 1: Counter()}, {0: 1, 1: 1}, set()
    for text, label in zip(texts, toxic.tolist(), strict=True):
        words = {w for x in WORD.findall(lowered(text or "")) for w in (x, x[:BEGINNING] + "-")}
        near = (label, *sorted(zlib.crc32(w.encode()) for w in words)[:2])
        if near not in met:
            met.add(near)
            seen[label].update(words)
            n[label] += 1
    odds = lambda w: np.log((seen[1][w] + 0.5) / n[1]) - np.log((seen[0][w] + 0.5) / n[0])
    offending = sorted(w for w, count in seen[1].items() if count >= max(3, SEEN * n[1]) and odds(w) >= ODDS)
    v = len(offending) + 1
    tagger = Tagger({w: i + 1 for i, w in enumerate(offending)}, np.full(v, -3.0), np.zeros(v), np.zeros((2, 2)), np.array([CLEAN, 0, 0]))
    words, sizes = tagger.numbers(texts)
    x, filled = _chains(words, sizes)
    wrong = (x > 0) & np.repeat(toxic, -(-sizes // CHAIN)).astype(bool)[:, None]
    # chains with offending words, and others
    some = np.flatnonzero((x > 0).any(axis=1))
    rest = np.setdiff1d(np.arange(len(x)), some)
    chosen = np.concatenate([np.random.default_rng(0).permutation(part)[:CHAINS] for part in (some, rest)])
    x, filled, y = x[chosen], filled[chosen], wrong[chosen].astype(np.int8)
    both = (filled[:, 1:] & filled[:, :-1])[..., None, None]
    true_pairs = (np.eye(2)[y[:, :-1]][..., :, None] * np.eye(2)[y[:, 1:]][..., None, :] * both).sum(axis=(0, 1))
    square = [np.zeros_like(w) for w in (tagger.own, tagger.near, tagger.change)]
    for _ in range(STEPS):
        chance, pairs = tagger.marginals(x, filled)
        error = (y - chance) * filled
        near = np.bincount(x[:, :-1].ravel(), error[:, 1:].ravel(), v) + np.bincount(x[:, 1:].ravel(), error[:, :-1].ravel(), v)
        slopes = [np.bincount(x.ravel(), error.ravel(), v) - 0.01 * tagger.own, near - 1.0 * tagger.near, true_pairs - (pairs * both).sum(axis=(0, 1)) - 0.1 * tagger.change]
        for w, slope, total in zip((tagger.own, tagger.near, tagger.change), slopes, square, strict=True):
            total += slope**2
            w += 0.5 * slope / np.sqrt(total + 1e-8)
    if len(set(toxic.tolist())) == 2:
        tagger.score = _logistic(features(*tagger.tag(texts)), toxic, weight)
    return tagger


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Fit on at most ``sample`` labelled documents of each class, chosen by a hash of their id.

    labels: doc_id and toxic (0 or 1; rows with a NULL are left out). One task fits the model, so
    neither the texts nor the tables of the fit take memory where the session runs."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(sample).union(known.where("toxic = 0").orderBy(*order).limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            toxic += batch.column("toxic").to_pylist()
        weight = np.array([total[y] / min(total[y], sample) for y in toxic])
        tagger = fit(texts, np.array(toxic, np.int64), weight / max(weight.mean(), 1e-9) if toxic else weight)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tagger)], pa.binary())], ["tagger"])

    found = rows.repartition(1).sortWithinPartitions("doc_id").select("text", "toxic").mapInArrow(fitted, "tagger binary").first()
    return pickle.loads(found["tagger"]) if found else fit([], np.zeros(0, np.int64), np.zeros(0))


def score(docs: DataFrame, tagger: Tagger, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with ``score`` (0 to 1) and ``spans``, the words toxic with a chance of at least ``least``.

    Spans are start and end in characters of the text. NULL and empty texts have no
    spans and the score of a text without any toxic word. Columns of these names are replaced."""
    docs = docs.drop("score", "spans")
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tagged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            chances, sizes = model.value.tag(texts)
            scores = 1 / (1 + np.exp(-features(chances, sizes) @ model.value.score))
            spans, end = [], np.cumsum(sizes)
            for text, first, last in zip(texts, end - sizes, end, strict=True):
                toxic = chances[first:last] >= least
                spans.append([{"start": m.start(), "end": m.end()} for m, x in zip(WORD.finditer(lowered(text)), toxic, strict=True) if x] if toxic.any() else [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(spans, arrow)], [*batch.schema.names, "score", "spans"])

    return docs.mapInArrow(tagged, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))]))
