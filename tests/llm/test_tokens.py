"""Token counts and packed sequences against the tokenizer's library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm.bpe import encoder
from pitwall.llm.packing import pack
from pitwall.llm.token_counts import count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["one two", "", None, "  a   b\n\n c ", "x <|endoftext|> y", "it's 'S É漢字 🙂\t\r\n", "word " * 3000, "one two", "a\n", "\x00   b"]


def _ids(texts):
    return [x.ids for x in Tokenizer.from_file(FILE).encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_librarys(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    expected = Tokenizer.from_file(path).encode_batch([x or "" for x in TEXTS], add_special_tokens=False)
    assert [x.tolist() for x in encoder(path)(TEXTS)] == [x.ids for x in expected]


def test_counts_are_stored_once(spark, tmp_path):
    docs = spark.createDataFrame([(i, x, "old") for i, x in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    expected = [(i, len((x or "").encode()), len(ids)) for i, (x, ids) in enumerate(zip(TEXTS, _ids(TEXTS), strict=True))]
    cache = str(tmp_path / "counts")
    for _ in range(2):
        got = count_tokens(docs, FILE, cache)
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()) == expected
        assert spark.read.parquet(f"{cache}/*").count() == len({x or "" for x in TEXTS})
    assert count_tokens(docs.limit(0), FILE, cache).count() == 0


def test_packing_is_a_round_trip(spark):
    texts = TEXTS * 30
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack(docs, FILE, length=64).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        parts[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(_ids(texts)):
        joined = [x for _, part, _ in sorted(parts[i]) for x in part]
        assert joined == [*ids, 0] and {n for *_, n in parts[i]} == {len(joined)}
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) * 64 < 1.02 * sum(r.length for r in rows) + 64


def test_packing_an_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
