"""Distances of sources against plain arithmetic and against SQL; all texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest

from pitwall.llm import divergence as module
from pitwall.llm.divergence import Trees, divergence, report, smoothed

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def _expected(rows, least):
    docs, n, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        words = re.findall("[a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda x: x[0].lower(), text or ""))
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        docs[lang].update(set(words))
        n[lang, source].update(words)
    out = set()
    for lang, source in groups:
        kept = [w for w, c in docs[lang].items() if c >= least]
        share = lambda counts: {w: 1 + 10**9 * (counts[w] + 5) // (sum(counts[x] for x in kept) + 5 * len(kept)) for w in kept}
        own, whole = share(n[lang, source]), share(sum((n[g] for g in groups if g[0] == lang), Counter()))
        others = {s: share(n[lang, s]) for x, s in groups if x == lang and s != source}
        pairs = [(-sum(abs(own[w] - p[w]) for w in kept), s) for s, p in others.items()]
        over = [(whole[w] - own[w], w) for w in kept if n[lang, source][w] and own[w] > whole[w]]
        for part, items in (("pair", pairs), ("term", over)):
            out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode()))) if part == "pair" or i < 50}
    return out


def test_against_plain_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAST_DOCUMENTS", 3)
    monkeypatch.setattr(module, "WIDTH", 8)
    rng = np.random.default_rng(1)
    words = [*(f"w{chr(97 + i // 10)}{chr(97 + i % 10)}" for i in range(60)), "Énorm", "ÉNORM", "THE", "the"]
    text = lambda size: " 7,".join(rng.choice(words, size, p=np.arange(len(words), 0, -1) / sum(range(len(words) + 1))))
    rows = [(i, text(rng.integers(0, 40)), "en" if i % 3 else "de", f"s{i % 5}", "x") for i in range(120)]
    rows += [(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "silent", "x"), (3, "once", "la", "a", "x"), (4, None, "la", "b", "x"), (5, "wab " * 9000, "en", "long", "x"), rows[0]]
    found = [tuple(r) for r in report(divergence(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(rows, 3)
    assert ("la", "a", "pair", "b", 0, 1) in found
    assert report(divergence(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_against_sql(spark, data_dir, size):
    path = f"{data_dir}/{size}/documents.parquet"
    sql = Path(module.__file__).with_name("source_divergence.sql").read_text()
    connection = duckdb.connect()
    connection.sql(f"create view documents as from '{path}'")
    expected = connection.sql(sql).fetchall()
    found = [tuple(r) for r in report(divergence(spark.read.parquet(path))).collect()]
    assert sorted(found) == sorted(expected) and expected


def test_equal_subtrees_are_one_node():
    trees = Trees(np.tile([3, 0, 0, 0], (2, 64)))
    assert [len(left) for left, _ in trees.levels[1:]] == [1] * 7 and trees.roots[0] == trees.roots[1]
    totals = np.array([1000, 2000])
    assert trees.distances(0, np.array([1]), totals).tolist() == [64 * (4_000_000 + 3 * 2_500_000)]


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 7 * 10**14, 10**12 + 7]), np.array([9 * 10**15] * 2 + [3 * 10**12 + 11])
    assert smoothed(count, total).tolist() == [1 + 10**9 * (int(c) + 5) // int(t) for c, t in zip(count, total, strict=True)]


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(module, "PIECE", 10)
    text = "aaaaaaaaaaaaaaaa bb é ccc dddd".encode()
    assert [x for p in module._pieces(text) for x in module._TERM.findall(p)] == module._TERM.findall(text)
    assert len(list(module._pieces(text))) == 2
