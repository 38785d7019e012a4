"""Readers for deliveries.

Two layouts carry the same feeds:

* :class:`FeedTables` - one table per feed holding every delivery, with a ``file_date``
  column (for example ``<dir>/results.parquet``).  Selecting a delivery is a filter on
  ``file_date`` that Spark pushes into the Parquet scan.
* :class:`DeliveryFolders` - the archive's own raw layout: one folder per delivery,
  ``<root>/<file_date>/``, holding ``circuits.csv`` and ``races.csv`` (CSV with a header),
  ``constructors.json``, ``drivers.json`` and ``results.json`` (one JSON object per line),
  ``pit_stops.json`` (one multi-line JSON array), and the folders ``lap_times/``
  (headerless CSV files) and ``qualifying/`` (multi-line JSON files).

Both return DataFrames with the feed's declared schema plus ``file_date``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.tables import _fs
from pitwall.sources.feeds import KEEP_SPACES, Feed, feed as lookup_feed

_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def check_file_date(file_date: str) -> str:
    """Reject anything but a ``YYYY-MM-DD`` delivery label."""
    if not isinstance(file_date, str) or not _DATE.match(file_date):
        raise ValueError(f"file_date must look like YYYY-MM-DD, got {file_date!r}")
    return file_date


def _as_feed(f) -> Feed:
    return f if isinstance(f, Feed) else lookup_feed(f)


class FeedTables:
    """Feeds stored as one Parquet table each, every delivery in one table."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, f) -> str:
        return f"{self.root}/{_as_feed(f).name}{self.suffix}"

    def table(self, f) -> DataFrame:
        """All deliveries of a feed, read with the declared schema."""
        f = _as_feed(f)
        return self.spark.read.schema(f.schema).parquet(self.path(f))

    def delivery(self, f, file_date: str) -> DataFrame:
        """The rows of one delivery (``file_date`` is pushed down to the scan)."""
        return self.table(f).where(F.col("file_date") == F.lit(check_file_date(file_date)))

    def stream(self, f) -> DataFrame:
        """The feed read as a stream of new files (each file is read once per checkpoint).

        A table stored as a single file is matched with a glob, which the file stream
        source accepts where a plain file path is refused."""
        f = _as_feed(f)
        path = self.path(f)
        fs, p = _fs(self.spark, path)
        if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
            path = path + "*"
        return self.spark.readStream.schema(f.schema).parquet(path)

    def file_dates(self, f) -> list[str]:
        """Delivery labels present in one feed, ascending (a handful of values)."""
        rows = self.table(f).select("file_date").distinct().collect()
        return sorted(r[0] for r in rows if r[0] is not None)

    def all_file_dates(self, feeds=None) -> list[str]:
        """Delivery labels present in any of the given feeds (default: all eight)."""
        from pitwall.sources.feeds import FEEDS

        names = [(_as_feed(f)).name for f in (feeds or FEEDS.values())]
        union = None
        for name in names:
            part = self.table(name).select("file_date")
            union = part if union is None else union.unionByName(part)
        rows = union.distinct().collect()
        return sorted(r[0] for r in rows if r[0] is not None)

    def latest_file_date(self, f) -> str | None:
        """The newest delivery label of a feed; Parquet footers answer this cheaply."""
        value = self.table(f).agg(F.max("file_date")).first()[0]
        return value

    def latest(self, f) -> DataFrame:
        """The feed as of its latest delivery."""
        latest = self.latest_file_date(f)
        df = self.table(f)
        if latest is None:
            return df.limit(0)
        return df.where(F.col("file_date") == F.lit(latest))


class DeliveryFolders:
    """Raw CSV and JSON files in one folder per delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, f, file_date: str) -> str:
        return f"{self.root}/{check_file_date(file_date)}/{_as_feed(f).raw_file}"

    def delivery(self, f, file_date: str) -> DataFrame:
        f = _as_feed(f)
        reader = self.spark.read.schema(f.raw_schema)
        for key, value in f.raw_options.items():
            reader = reader.option(key, value)
        path = self.path(f, file_date)
        df = reader.csv(path) if f.raw_format == "csv" else reader.json(path)
        return df.withColumn("file_date", F.lit(file_date))

    def all_paths(self, f) -> str:
        """A glob matching the feed's file (or folder of files) in every delivery."""
        f = _as_feed(f)
        return f"{self.root}/*/{f.raw_file}" + ("/*" if "." not in f.raw_file else "")

    def label_from_path(self, df: DataFrame) -> DataFrame:
        """Add ``file_date`` from the dated folder in each row's file path."""
        label = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/", 1)
        return df.withColumn("file_date", label)

    def stream(self, f) -> DataFrame:
        """New delivery folders' files of one feed as a stream; ``file_date`` is taken
        from the folder name in each file's path."""
        f = _as_feed(f)
        reader = self.spark.readStream.schema(f.raw_schema)
        for key, value in f.raw_options.items():
            reader = reader.option(key, value)
        path = self.all_paths(f)
        df = reader.csv(path) if f.raw_format == "csv" else reader.json(path)
        return self.label_from_path(df)


def read_csv_with_header(spark: SparkSession, path: str, schema) -> DataFrame:
    """One typed CSV file whose first line is a header; columns bind by position."""
    return spark.read.schema(schema).options(header="true", **KEEP_SPACES).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every headerless CSV file in a folder."""
    return spark.read.schema(schema).options(header="false", **KEEP_SPACES).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """One JSON object per line; fields bind by name, nested structs included."""
    return spark.read.schema(schema).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON documents that span lines (a file, or a folder of such files)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)
