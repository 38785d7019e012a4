"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.llm.bpe import encoder
from pitwall.llm.shared import stored

#: Windows that a partition keeps open.
OPEN_WINDOWS = 64
#: Partitions whose open windows meet in one partition of the next round.
MERGED_PARTITIONS = 16
#: Sequences sent on at a time.
BATCH = 512


@dataclass
class Window:
    """A sequence being filled."""

    pieces: list[dict] = field(default_factory=list)
    used: int = 0

    def add(self, pieces: list[dict], size: int) -> None:
        self.pieces += pieces
        self.used += size


class Packer:
    """Places pieces best-fit into a fixed number of open windows."""

    def __init__(self, length: int, most: int) -> None:
        self.length, self.most = length, most
        self.open: list[Window] = []

    def place(self, pieces: list[dict], size: int) -> Iterator[Window]:
        """Put pieces that belong together into the window they fill best.

        Where none has room, the fullest of too many windows is given back to make place for a
        new one; a full window is given back at once."""
        room = [w for w in self.open if w.used + size <= self.length]
        if room:
            window = max(room, key=lambda w: w.used)
        else:
            if len(self.open) >= self.most:
                fullest = max(self.open, key=lambda w: w.used)
                self.open.remove(fullest)
                yield fullest
            self.open.append(window := Window())
        window.add(pieces, size)
        if window.used == self.length:
            self.open.remove(window)
            yield window


def _schema(doc_id: T.DataType, keep_ids: bool) -> T.StructType:
    long = T.LongType()
    piece = T.StructType().add("doc_id", doc_id).add("start", long).add("length", long).add("ids_crc32", long).add("doc_tokens", long).add("offset", long)
    piece = piece.add("ids", T.ArrayType(T.IntegerType())) if keep_ids else piece
    return T.StructType().add("sequence_id", long).add("open", T.BooleanType()).add("pieces", T.ArrayType(piece))


def _numbered(windows: Iterable[tuple[Window, bool]], schema: pa.Schema, number: int) -> Iterator[pa.RecordBatch]:
    """Rows of sequences. Ids come from the round, the partition and the order within it, so a repeated task gives the same."""
    rows: list[dict] = []
    first = number << 56 | TaskContext.get().partitionId() << 28
    for n, (window, still_open) in enumerate(windows):
        at = 0
        for piece in window.pieces:
            piece["offset"] = at
            at += piece["length"]
        rows.append({"sequence_id": first + n, "open": still_open, "pieces": window.pieces})
        if len(rows) == BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``length`` tokens, one row each.

    docs: ``doc_id`` (any type) and ``text``; other columns are left out.
    A document is its token ids (see ``bpe.encoder``) and then ``end_id``, so NULL and empty
    texts are one token. Returned are doc_id, start (ids of the document before the piece),
    length, ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens, sequence_id,
    offset (in the sequence, without gaps) and, with ``keep_ids``, ids.

    Every partition of the input fills its sequences on its own: whole lengths of a document
    become sequences of their own, and the rest goes best-fit into one of ``OPEN_WINDOWS``
    open windows. Windows left open at the end are merged in rounds, each over a
    ``MERGED_PARTITIONS``-th of the partitions, so no task ever gets more than a fixed number
    of them for each partition it takes over. Texts are never shuffled. Repeated rows are
    packed as often as they occur."""
    schema = _schema(docs.schema["doc_id"].dataType, keep_ids)
    arrow = to_arrow_schema(schema)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows() -> Iterator[tuple[Window, bool]]:
            packer = Packer(length, OPEN_WINDOWS)
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer)(batch.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, end_id).astype("<u4")
                    for start in range(0, len(ids), length):
                        part = ids[start : start + length]
                        piece = {"doc_id": doc_id, "start": start, "length": len(part), "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids)}
                        if keep_ids:
                            piece["ids"] = part.astype(np.int32)
                        for window in packer.place([piece], len(part)):
                            yield window, False
            for window in packer.open:
                yield window, True

        yield from _numbered(windows(), arrow, 0)

    def merge(batches: Iterable[pa.RecordBatch], number: int, last: bool) -> Iterator[pa.RecordBatch]:
        def windows() -> Iterator[tuple[Window, bool]]:
            packer = Packer(length, OPEN_WINDOWS)
            for batch in batches:
                for pieces in batch.column("pieces").to_pylist():
                    for window in packer.place(pieces, sum(x["length"] for x in pieces)):
                        yield window, False
            for window in packer.open:
                yield window, not last

        yield from _numbered(windows(), arrow, number)

    texts = docs.select("doc_id", "text")
    rounds = [stored(texts.mapInArrow(fill, schema), "packed")]
    left = rounds[0].rdd.getNumPartitions()
    while len(rounds) == 1 or left > 1:
        left = -(-left // MERGED_PARTITIONS)
        number, last = len(rounds), left == 1
        merged = rounds[-1].where("open").coalesce(left).mapInArrow(lambda x, n=number, end=last: merge(x, n, end), schema)
        rounds.append(stored(merged, "merged"))
    done = rounds[0].where("not open")
    for x in rounds[1:]:
        done = done.unionByName(x.where("not open"))
    return done.select("sequence_id", F.explode("pieces").alias("piece")).select("piece.*", "sequence_id")
