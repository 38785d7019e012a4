"""Stored tables: Parquet by path, with declared schemas and partition-aware writes.

Sinks:

* :func:`refresh` - replace a whole table (static overwrite; partitions missing from
  the input disappear).
* :func:`overwrite_partitions` - replace only the partitions present in the input
  (dynamic overwrite by path; other partitions keep their files).
* :func:`upsert` - keyed upsert: read only the touched partitions, anti join + union,
  write them back with dynamic overwrite.
* :func:`merge_update` - keyed merge that updates selected columns (see
  :func:`pitwall.operators.merge.merge_selected`).
* :func:`drop_partitions` / :func:`append` - drop the partitions a batch reloads, then
  append to them.

Race-level tables are partitioned by a hidden ``race_bucket = race_id div width``
column rather than one directory per race: a function of the key, so a row never
moves between partitions, but with ~``width`` times fewer directories and files.
``width=1`` gives one partition per race.

Every write goes through ``rebalance`` on the partition column: adaptive execution
groups each partition's rows into few files and splits a skewed partition (the
endurance race holds a tenth of all laps) over several tasks.

Writes are not atomic across partitions and assume one writer at a time; replaying
the deliveries in order rebuilds any table (see ``pitwall.plans.pipeline``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.merge import merge_selected, upsert_rows

RACE_BUCKET = "race_bucket"
DEFAULT_BUCKET_WIDTH = 100


@dataclass(frozen=True)
class TableSpec:
    """A stored table: visible schema, merge key and partitioning.

    ``partition_by`` names a visible column to partition on; ``bucket_of`` names a
    visible column whose ``div bucket_width`` becomes the hidden partition column."""

    name: str
    schema: T.StructType
    keys: tuple = ()
    partition_by: str | None = None
    bucket_of: str | None = None
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def partition_col(self) -> str | None:
        if self.bucket_of:
            return RACE_BUCKET
        return self.partition_by

    @property
    def storage_schema(self) -> T.StructType:
        if self.bucket_of:
            return T.StructType(list(self.schema.fields) + [T.StructField(RACE_BUCKET, T.LongType())])
        return self.schema

    def partition_value(self, c: Column | None = None) -> Column:
        """Expression of the partition column from the visible columns."""
        if self.bucket_of:
            source = c if c is not None else F.col(self.bucket_of)
            return F.floor(source / F.lit(self.bucket_width)).cast("bigint")
        return F.col(self.partition_by)

    def with_width(self, width: int) -> "TableSpec":
        return TableSpec(self.name, self.schema, self.keys, self.partition_by, self.bucket_of, width)


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists once a write has created its folder.  (Dynamic partition
    overwrites leave no ``_SUCCESS`` marker, so the folder itself is the test.)"""
    return path_exists(spark, path)


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the current run (scratch output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


# ---------------------------------------------------------------- reads


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def partition_folders(spark: SparkSession, path: str, spec: TableSpec, partitions) -> list[str]:
    """Folders of the given partition values that exist, found with one listing of the
    table's top folder (never a recursive listing of the whole table)."""
    fs, root = _fs(spark, path)
    wanted = {f"{spec.partition_col}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in partitions}
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name in wanted:
            found.append(f"{path.rstrip('/')}/{name}")
    return sorted(found)


def read_stored(spark: SparkSession, path: str, spec: TableSpec, partitions=None) -> DataFrame:
    """Stored rows including the hidden partition column; empty if the table is missing.

    ``partitions`` restricts the read to those partition values: only their folders are
    listed and scanned, so touching a few partitions of a large table costs only them."""
    if not table_exists(spark, path):
        return empty(spark, spec.storage_schema)
    reader = spark.read.schema(spec.storage_schema)
    if partitions is None:
        df = reader.parquet(path)
    else:
        folders = partition_folders(spark, path, spec, partitions)
        if not folders:
            return empty(spark, spec.storage_schema)
        df = reader.option("basePath", path).parquet(*folders)
    # Partition columns come back last; restore the declared order.
    return df.select(*[f.name for f in spec.storage_schema.fields])


def read_table(spark: SparkSession, path: str, spec: TableSpec, partitions=None) -> DataFrame:
    """The visible columns of a stored table, in declared order."""
    return read_stored(spark, path, spec, partitions).select(*spec.columns)


# ---------------------------------------------------------------- writes


def _conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared schema and add the hidden partition column."""
    out = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    if spec.bucket_of:
        out.append(spec.partition_value().alias(RACE_BUCKET))
    return df.select(*out)


def _writer(df: DataFrame, spec: TableSpec, mode: str, overwrite_mode: str | None):
    if spec.partition_col:
        df = df.hint("rebalance", spec.partition_col)
    w = df.write.mode(mode)
    if overwrite_mode:
        w = w.option("partitionOverwriteMode", overwrite_mode)
    if spec.partition_col:
        w = w.partitionBy(spec.partition_col)
    return w


def refresh(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Replace the whole table with ``df``."""
    _writer(_conform(df, spec), spec, "overwrite", "static").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, spec: TableSpec, conformed: bool = False) -> None:
    """Replace only the partitions that ``df`` holds rows for; create the table if missing."""
    if not spec.partition_col:
        raise ValueError(f"{spec.name}: overwriting partitions needs a partitioned table")
    stored = df if conformed else _conform(df, spec)
    _writer(stored, spec, "overwrite", "dynamic").parquet(path)


def sort_values(values) -> list:
    """Partition values in order, NULL last."""
    return sorted(values, key=lambda v: (v is None, v if v is not None else 0))


def touched_partitions(df: DataFrame, spec: TableSpec) -> list:
    """Distinct partition values of a batch: at most one value per partition, so
    this small list is all that reaches the Spark driver."""
    rows = df.select(spec.partition_value().alias("_p")).distinct().collect()
    return sort_values(r[0] for r in rows)


def upsert(spark: SparkSession, source: DataFrame, path: str, spec: TableSpec, partitions=None) -> None:
    """Keyed upsert of ``source`` into the table at ``path``.

    Reads only the partitions the source touches, replaces matched rows whole,
    inserts new ones, and rewrites just those partitions.  The source must hold each
    key at most once.  ``partitions`` lists the touched partition values when the
    caller already knows them (saves one pass over the source)."""
    if not spec.keys or not spec.partition_col:
        raise ValueError(f"{spec.name}: upsert needs keys and a partitioned table")
    src = _conform(source, spec)
    parts = touched_partitions(source, spec) if partitions is None else sort_values(partitions)
    if not parts:
        return
    target = read_stored(spark, path, spec, parts)
    merged = upsert_rows(target, src, spec.keys)
    overwrite_partitions(merged, path, spec, conformed=True)


def merge_update(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    spec: TableSpec,
    update_cols,
    now: Column,
    partitions=None,
) -> None:
    """Keyed merge updating only ``update_cols`` (plus audit dates) of matched rows."""
    parts = touched_partitions(source, spec) if partitions is None else sort_values(partitions)
    if not parts:
        return
    target = read_stored(spark, path, spec, parts).select(*spec.columns)
    merged = merge_selected(target, source.select(*[c for c in spec.columns if c in source.columns]),
                            spec.keys, update_cols, now)
    overwrite_partitions(merged, path, spec)


def empty_partitions(spark: SparkSession, path: str, spec: TableSpec, partitions) -> None:
    """Replace the given partitions that exist by ones without rows.

    A dynamic overwrite leaves partitions alone that its input has no rows for, so each is
    overwritten on its own."""
    inner = T.StructType([f for f in spec.storage_schema.fields if f.name != spec.partition_col])
    for folder in partition_folders(spark, path, spec, partitions):
        empty(spark, inner).coalesce(1).write.mode("overwrite").parquet(folder)


def restore_keys(spark: SparkSession, kept: DataFrame, path: str, spec: TableSpec) -> None:
    """Undo a keyed merge: ``kept`` holds every key that it wrote, with the row that was there
    before, or ``existed`` = false for a key that was new. Other rows stay."""
    parts = touched_partitions(kept, spec)
    if not parts:
        return
    target = read_stored(spark, path, spec, parts)
    others = upsert_rows(target, _conform(kept, spec), spec.keys).join(
        kept.where("not existed").select(*(F.col(k).alias(f"new_{k}") for k in spec.keys)),
        reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in spec.keys]), "left_anti")
    left = set(touched_partitions(others, spec))
    overwrite_partitions(others, path, spec, conformed=True)
    empty_partitions(spark, path, spec, [p for p in parts if p not in left])


def drop_partitions(spark: SparkSession, path: str, spec: TableSpec, partitions) -> None:
    """Delete the folders of the given partition values (missing ones are skipped)."""
    fs, root = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    for value in partitions:
        label = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        part = jvm.org.apache.hadoop.fs.Path(root, f"{spec.partition_col}={label}")
        if fs.exists(part):
            fs.delete(part, True)


def append(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Append rows; partitioned tables get new files in the matching folders."""
    _writer(_conform(df, spec), spec, "append", None).parquet(path)


def register(spark: SparkSession, database: str, name: str, path: str, spec: TableSpec) -> str:
    """Make a stored table queryable by name without copying it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    full = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.storage_schema.fields)
    part = f" PARTITIONED BY (`{spec.partition_col}`)" if spec.partition_col else ""
    spark.sql(f"CREATE TABLE {full} ({ddl}) USING parquet{part} LOCATION '{path}'")
    if spec.partition_col and table_exists(spark, path):
        spark.sql(f"MSCK REPAIR TABLE {full}")
    return f"{database}.{name}"
