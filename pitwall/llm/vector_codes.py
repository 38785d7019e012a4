"""Vectors compressed to one byte-sized code per part, by k-means whose members stay with their entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import joined_small, stored

#: Parts of a vector, entries of each part's codebook, and rounds of assignment and update.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components become whole numbers of this fraction of one.
SCALE = 256
#: Beyond it, a component has no exact squared distance in 64 bits.
LARGEST = 2.0**17
#: Members of an entry that share a task: an entry with more is dealt out by a salt.
TOGETHER = 2_000
#: Differences computed at a time.
AT_ONCE = 1_000_000


class Codes(NamedTuple):
    """``rows``: vec_id, label, code, error. ``books``: entries by part, entry and place."""

    rows: DataFrame
    books: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()


def nearest(parts: np.ndarray, position: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry nearest to each part in the codebook of its position, the lower of equals, and its squared distance."""
    entry, distance = np.empty(len(parts), np.int32), np.empty(len(parts), np.int64)
    step = max(1, AT_ONCE // max(1, books[0].size))
    for i in range(0, len(parts), step):
        far = ((books[position[i : i + step]] - parts[i : i + step, None]) ** 2).sum(axis=2)
        entry[i : i + step] = far.argmin(axis=1)
        distance[i : i + step] = far.min(axis=1)
    return entry, distance


def _assigned(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Members with their nearest entry, its distance, and whether it is another than before."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = pc.list_flatten(batch.column("part")).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                entry, distance = nearest(parts, batch.column("position").to_numpy(), books)
                moved = entry != batch.column("entry").to_numpy()
                columns = [batch.column("row"), batch.column("position"), pa.array(entry), batch.column("part"), pa.array(distance), pa.array(moved)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "position", "entry", "part", "distance", "moved"])

    return members.mapInArrow(assign, "row long, position int, entry int, part array<long>, distance long, moved boolean")


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the floored mean of its members; one without members stays. Only sums leave the tasks."""
    sums = [F.sum(F.col("part")[i]) for i in range(books.shape[2])]
    books = books.copy()
    for position, entry, count, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
        books[position, entry] = np.array(total, np.int64) // count
    return books


def compress(vectors: DataFrame) -> Codes:
    """Codes of all vectors, and the codebooks they refer to.

    vectors: vec_id, embedding, label. Rows whose vector is NULL or holds a NULL or a number that
    isn't finite are left out. The codebooks start from the vectors of the smallest vec_ids; with
    fewer than ENTRIES vectors, they have fewer entries. Repeated rows are coded each.

    All vectors are expected to have one length, a multiple of PARTS. Rows of another length than
    most, or with a component of LARGEST or more, have a NULL code and error and no part in the
    codebooks. An empty table gives no rows.

    The parts of vectors live with their entry: each task holds members of few entries, sums them
    up, and finds their next entry; only members that change it are shuffled to their new owner."""
    whole = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where("embedding is not null").where(finite).select("vec_id", "label", whole.alias("x"))
    fits = F.forall("x", lambda x: F.abs(x) < LARGEST) & (F.size("x") % PARTS == 0)
    numbers = F.when(fits, F.transform("x", lambda x: F.floor(F.when(F.abs(x) < LARGEST, x) * SCALE)))
    kept = stored(kept.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", numbers.alias("x")), "whole-vectors")

    usual = kept.where("x is not null").groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = usual or (0, 0)
    coded = kept.where(F.size("x") == size)
    first = coded.orderBy(F.asc_nulls_last("vec_id"), "x").limit(ENTRIES).collect()
    width = size // PARTS
    books = np.array([r["x"] for r in first], np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2)

    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.slice("x", i * width + 1, F.lit(width)))
    members = coded.select("row", F.posexplode(parts).alias("position", "part")).withColumn("entry", F.lit(-1))
    owner = ["position", "entry", F.pmod(F.xxhash64("row"), F.lit(1 + count // TOGETHER))]
    for number in range(ROUNDS if first else 0):
        found = _assigned(members, books)
        arriving = found.where("moved").repartition(*owner)
        # in the first round, all members arrive
        members = stored((found.where("not moved").union(arriving) if number else arriving).select("row", "position", "entry", "part"), "entry-members")
        books = _updated(members, books)

    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda x: F.lower(F.lpad(F.hex(x["entry"]), 2, "0"))), "")
    final = (_assigned(members, books) if first else members.withColumn("distance", F.lit(0).cast("long"))).groupBy("row").agg(codes.alias("code"), F.sum("distance").alias("error"))
    return Codes(stored(kept.select("row", "vec_id", "label").join(final, "row", "left").drop("row"), "vector-codes"), books)


def with_label_errors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``label_error``, the error summed over all rows of a label; NULL labels are one."""
    rows = rows.withColumn("label_key", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("-")))
    totals = rows.groupBy("label_key").agg(F.sum("error").alias("label_error"))
    return joined_small(rows, stored(totals, "label-errors"), ["label_key"]).drop("label_key")
