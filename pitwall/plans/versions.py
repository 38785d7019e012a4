"""Every version of the dimension rows, with its period of validity.

Each delivery resends the dimensions whole and replaces the stored tables, so what they said
before is only in the deliveries. A version is a run of consecutive deliveries that hold an id
with the same values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import full_name
from pitwall.operators.keys import classify_keys, split_rejects
from pitwall.plans.ingest import REASON, quarantine_rows
from pitwall.plans.quality import DIMENSION_IDS
from pitwall.sources.feeds import DIMENSIONS, Feed
from pitwall.sources.readers import FeedTables


def _compared(rows: DataFrame, columns) -> Column:
    """The values that make a version, as one struct; structs are compared field by field."""
    out = []
    for c in columns:
        kind = rows.schema[c].dataType
        out += [F.col(f"{c}.{x.name}").alias(f"{c}_{x.name}") for x in kind.fields] if isinstance(kind, T.StructType) else [F.col(c)]
    return F.struct(*out)


def versions(rows: DataFrame, key: str, dates: list[str]) -> DataFrame:
    """One row per version of ``key``: valid_from, valid_to (the delivery after its last, NULL if
    there is none) and the delivered columns. A key is at most once in each of the ``dates``."""
    columns = [c for c in rows.columns if c not in (key, "file_date")]
    labels = F.array(*map(F.lit, dates)) if dates else F.array().cast("array<string>")
    by_date = Window.partitionBy(key).orderBy("_at")
    numbered = rows.withColumn("_at", F.array_position(labels, F.col("file_date"))).withColumn("_values", _compared(rows, columns))
    goes_on = (F.lag("_at").over(by_date) == F.col("_at") - 1) & F.lag("_values").over(by_date).eqNullSafe(F.col("_values"))
    runs = numbered.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_date))
    first = F.min_by(F.struct("file_date", *columns), "_at").alias("_first")
    found = runs.groupBy(key, "_run").agg(first, F.max("_at").alias("_last"))
    return found.select(key, F.col("_first.file_date").alias("valid_from"), F.get(labels, F.col("_last").cast("int")).alias("valid_to"), *(F.col(f"_first.{c}").alias(c) for c in columns))


def write_history(feeds: FeedTables, root: str) -> DataFrame:
    """Write a table of versions for each dimension, ``<root>/<feed>``, and one of rejected rows, ``<root>/quarantine``.

    Returns feed, id, valid_from, valid_to and name of all versions. Rows without an id, and all
    rows of an id that differ within a delivery, are rejected and count as missing there."""

    def of(f: Feed) -> DataFrame:
        key = DIMENSION_IDS[f.name]
        good, bad = split_rejects(classify_keys(feeds.table(f), ["file_date", key], REASON), REASON)
        versions(good, key, feeds.file_dates(f)).write.mode("overwrite").parquet(f"{root}/{f.name}")
        rejects.append(quarantine_rows(bad, f.name, f.raw_columns))
        stored = feeds.spark.read.parquet(f"{root}/{f.name}")
        name = full_name() if isinstance(stored.schema["name"].dataType, T.StructType) else F.col("name")
        return stored.select(F.lit(f.name).alias("feed"), F.col(key).alias("id"), "valid_from", "valid_to", name.alias("name"))

    rejects: list[DataFrame] = []
    found = reduce(DataFrame.unionByName, [of(f) for f in DIMENSIONS])
    reduce(DataFrame.unionByName, rejects).write.mode("overwrite").parquet(f"{root}/quarantine")
    return found
