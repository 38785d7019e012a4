"""Helpers shared by the text operators: intermediate tables, the tables of a folder, document shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import scratch_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the cluster's shared folder that no other run uses."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to the shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and every
    later use sees the same rows."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def share(doc_id: Column, parts: int) -> Column:
    """The part (0 to parts - 1) a document falls in, by the CRC-32 of its id as text.

    A NULL id counts as the empty text and so falls in part 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def in_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that the texts of a slice hold about ``most`` bytes, or are a single longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def row_key(*columns: str) -> Column:
    """A 128-bit digest of columns as text; rows that are equal in them share it, NULLs included."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(x).cast("string")), F.lit("-")) for x in columns]
    return F.unhex(F.md5(F.concat_ws("\x00", *parts)))


def joined_small(df: DataFrame, small: DataFrame, on: list[str], how: str = "inner", most_rows: int = 1_000_000) -> DataFrame:
    """``df`` joined with a stored table of short rows, broadcast if it has at most ``most_rows``, else shuffled."""
    return df.join(F.broadcast(small) if small.limit(most_rows + 1).count() <= most_rows else small, on, how)
