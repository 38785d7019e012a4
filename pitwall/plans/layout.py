"""Stored tables of the two managed layers and where they live.

``processed`` holds one typed table per feed; ``presentation`` holds the reporting
tables; ``quarantine`` holds rows a merge rejected.  A :class:`Warehouse` maps table
names to folders under one root path, which callers choose (a shared file system
location on a cluster).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import tables as store
from pitwall.operators.tables import TableSpec


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "double": T.DoubleType(),
    "float": T.FloatType(), "timestamp": T.TimestampType(), "date": T.DateType(), "boolean": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """``"name type, name type"`` with atomic types -> StructType (no session needed)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


PROCESSED = {
    "circuits": TableSpec(
        "circuits",
        _schema("circuit_id bigint, circuit_ref string, name string, location string, country string, "
                "latitude double, longitude double, altitude int, data_source string, file_date string, "
                "ingestion_date timestamp"),
    ),
    "races": TableSpec(
        "races",
        _schema("race_id bigint, race_year int, round int, circuit_id bigint, name string, "
                "ingestion_date timestamp, race_timestamp timestamp"),
        partition_by="race_year",
    ),
    "constructors": TableSpec(
        "constructors",
        _schema("constructor_id bigint, constructor_ref string, name string, nationality string, "
                "data_source string, file_date string, ingestion_date timestamp"),
    ),
    "drivers": TableSpec(
        "drivers",
        _schema("driver_id bigint, driver_ref string, number int, code string, name string, dob string, "
                "nationality string, data_source string, file_date string, ingestion_date timestamp"),
    ),
    "results": TableSpec(
        "results",
        _schema("result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, number int, "
                "grid int, position int, position_text string, position_order int, points float, laps int, "
                "time string, milliseconds int, fastest_lap int, rank int, fastest_lap_time string, "
                "fastestLapSpeed string, data_source string, file_date string, ingestion_date timestamp"),
        keys=("result_id", "race_id"),
        bucket_of="race_id",
    ),
    "pitstops": TableSpec(
        "pitstops",
        _schema("race_id bigint, driver_id bigint, stop string, lap int, time string, duration string, "
                "milliseconds int, data_source string, ingestion_date timestamp"),
        keys=("race_id", "driver_id", "stop"),
        bucket_of="race_id",
    ),
    "laptimes": TableSpec(
        "laptimes",
        _schema("race_id bigint, driver_id bigint, lap int, position string, duration string, "
                "milliseconds int, data_source string, ingestion_date timestamp"),
        keys=("race_id", "driver_id", "lap"),
        bucket_of="race_id",
    ),
    "qualifying": TableSpec(
        "qualifying",
        _schema("qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, number int, "
                "position int, q1 string, q2 string, q3 string, data_source string, "
                "ingestion_date timestamp"),
        keys=("qualify_id", "race_id"),
        bucket_of="race_id",
    ),
}

PRESENTATION = {
    "race_results": TableSpec(
        "race_results",
        _schema("race_id bigint, race_year int, race_name string, race_date timestamp, driver_name string, "
                "driver_number int, circuit_location string, driver_nationality string, position int, "
                "team string, grid int, fastest_lap int, race_time string, points float, file_date string, "
                "created_date timestamp"),
        keys=("driver_name", "race_id"),
        bucket_of="race_id",
    ),
    "drivers_standings": TableSpec(
        "drivers_standings",
        _schema("race_year int, driver_name string, driver_nationality string, total_points double, "
                "wins bigint, rank int"),
        keys=("race_year", "driver_name", "driver_nationality"),
        partition_by="race_year",
    ),
    "constructors_standing": TableSpec(
        "constructors_standing",
        _schema("race_year int, team string, total_points double, wins bigint, rank int"),
        keys=("race_year", "team"),
        partition_by="race_year",
    ),
    "calculated_race_results": TableSpec(
        "calculated_race_results",
        _schema("race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, "
                "position int, points int, calculated_points int, created_date timestamp, "
                "updated_date timestamp"),
        keys=("driver_id", "race_id"),
        bucket_of="race_id",
    ),
}

QUARANTINE = TableSpec(
    "quarantine",
    _schema("feed string, file_date string, reason string, row_json string"),
    partition_by="file_date",
)

APPLIED = TableSpec(
    "applied_deliveries",
    _schema("file_date string, table_name string, row_count bigint, applied_at timestamp"),
    partition_by="file_date",
)


# One row per delivery: what it held (a digest), whether its changes are in the tables
# ('started', 'applied' or 'withdrawn'), and where the rows it replaced are kept.
DELIVERIES = TableSpec(
    "deliveries",
    _schema("file_date string, state string, digest string, undo_path string, tables_before string"),
    partition_by="file_date",
)


class Warehouse:
    """Folders of the processed, presentation and quarantine tables under one root.

    While a delivery is applied (from :meth:`begin` on), :meth:`remember` keeps the rows that
    it is about to replace, so that :mod:`pitwall.plans.history` can take it back."""

    def __init__(self, spark: SparkSession, root: str, bucket_width: int = store.DEFAULT_BUCKET_WIDTH):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_width = bucket_width
        self._undo: tuple[str, set[str]] | None = None
        self._begun: dict[str, dict] = {}
        #: Deliveries being applied whose reports are stored already.
        self.refreshed: set[str] = set()

    def spec(self, name: str) -> TableSpec:
        spec = PROCESSED.get(name) or PRESENTATION.get(name)
        if spec is None:
            raise ValueError(f"unknown table {name!r}")
        return spec.with_width(self.bucket_width) if spec.bucket_of else spec

    def path(self, name: str) -> str:
        layer = "processed" if name in PROCESSED else "presentation"
        return f"{self.root}/{layer}/{name}"

    def read(self, name: str, partitions=None) -> DataFrame:
        return store.read_table(self.spark, self.path(name), self.spec(name), partitions)

    def exists(self, name: str) -> bool:
        return store.table_exists(self.spark, self.path(name))

    # quarantine: one folder per table whose merge rejects rows, partitioned by delivery
    def quarantine_path(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def write_quarantine(self, table: str, rejects: DataFrame) -> None:
        """Store a delivery's rejected rows; re-running the delivery replaces them."""
        store.overwrite_partitions(rejects, self.quarantine_path(table), QUARANTINE)

    def clear_quarantine(self, table: str, file_date: str) -> None:
        """Empty the quarantine of a delivery that has no rejected rows (any more)."""
        path = self.quarantine_path(table)
        if store.table_exists(self.spark, path):
            store.empty_partitions(self.spark, path, QUARANTINE, [file_date])

    def read_quarantine(self, tables=None) -> DataFrame:
        names = tables or list(PROCESSED) + list(PRESENTATION)
        out = None
        for name in names:
            df = store.read_table(self.spark, self.quarantine_path(name), QUARANTINE)
            out = df if out is None else out.unionByName(df)
        return out

    # log of applied deliveries, for resuming a replay
    @property
    def applied_path(self) -> str:
        return f"{self.root}/_applied_deliveries"

    def applied(self) -> set[str]:
        df = store.read_table(self.spark, self.applied_path, APPLIED)
        return {r[0] for r in df.select("file_date").distinct().collect()}

    # record of deliveries and of the rows that they replaced
    @property
    def deliveries_path(self) -> str:
        return f"{self.root}/_deliveries"

    def deliveries(self) -> dict[str, dict]:
        """The record of every delivery ever begun, by its date."""
        rows = store.read_table(self.spark, self.deliveries_path, DELIVERIES).collect()
        return {r["file_date"]: r.asDict() for r in rows}

    def record(self, *entries: dict) -> None:
        rows = self.spark.createDataFrame([tuple(e.get(c) for c in DELIVERIES.columns) for e in entries], DELIVERIES.schema)
        store.overwrite_partitions(rows.coalesce(1), self.deliveries_path, DELIVERIES)

    def begin(self, file_date: str, digest: str | None = None) -> dict:
        """Open a delivery's record before its first write.

        A delivery that is applied again, or was cut off, keeps the rows first set aside for it:
        the tables already hold its changes."""
        entry = self.begin_all({file_date: digest})[file_date]
        self._undo = entry["undo_path"], set(entry["tables_before"].split(","))
        return entry

    def begin_all(self, digests: dict[str, str | None]) -> dict[str, dict]:
        """Open the records of several deliveries, given with their digests, that are loaded together.

        The first of them makes all tables that are missing. What they replace is kept in one folder."""
        known, opened = self.deliveries(), []
        together = f"{self.root}/_replaced/{uuid.uuid4().hex[:12]}"
        for i, file_date in enumerate(sorted(digests)):
            entry = known.get(file_date)
            if entry is None or entry["state"] == "withdrawn":
                there = [name for name in [*PROCESSED, *PRESENTATION] if i or self.exists(name)]
                entry = {"file_date": file_date, "state": "started", "digest": digests[file_date], "tables_before": ",".join(there),
                         "undo_path": f"{together}/{file_date}"}
                opened.append(entry)
            self._begun[file_date] = entry
        if opened:
            self.record(*opened)
        return {file_date: self._begun[file_date] for file_date in digests}

    def remember(self, name: str, rows: DataFrame | None = None, partitions=None) -> None:
        """Set aside what the next write to a table replaces.

        ``rows``: the rows to be written by key; their keys are kept with the stored row of each,
        if there is one. Without ``rows``, the whole table is kept."""
        if self._undo is None or name not in self._undo[1]:
            return
        path = f"{self._undo[0]}/{name}"
        if any(store.path_exists(self.spark, f"{kept}/_SUCCESS") for kept in (path, self._together(self._undo[0], name))):
            return
        if rows is None:
            self.read(name).write.mode("overwrite").parquet(path)
            return
        spec = self.spec(name)
        if partitions is None:
            partitions = store.touched_partitions(rows, spec)
        stored = self.read(name, partitions).withColumn("existed", F.lit(True)).alias("t")
        keys = rows.select(*(F.col(k).cast(spec.schema[k].dataType).alias(k) for k in spec.keys)).alias("s")
        same = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in spec.keys])
        columns = [F.col(f"{'s' if c in spec.keys else 't'}.{c}") for c in spec.columns]
        keys.join(stored, same, "left").select(*columns, F.coalesce("existed", F.lit(False)).alias("existed")).write.mode("overwrite").parquet(path)

    @staticmethod
    def _together(undo_path: str, name: str) -> str:
        """Where deliveries loaded together keep what they replaced in a table."""
        return f"{undo_path.rpartition('/')[0]}/together/{name}"

    def remember_all(self, name: str, rows: DataFrame, dates: list[str]) -> None:
        """Set aside what begun deliveries replace in a table, all in one write.

        ``rows`` say in ``replaced_by`` which delivery replaces them. A delivery that began before the
        others and was cut off has a folder of its own and keeps what was set aside for it then."""
        begun = {d: self._begun[d] for d in dates if name in self._begun[d]["tables_before"].split(",")}
        path = self._together(self._begun[dates[-1]]["undo_path"], name)
        for file_date in [d for d, entry in begun.items() if self._together(entry["undo_path"], name) != path]:
            entry = begun.pop(file_date)
            if self.replaced(entry, name) is None:
                rows.where(F.col("replaced_by") == file_date).drop("replaced_by").write.mode("overwrite").parquet(f"{entry['undo_path']}/{name}")
        kept = rows.where(F.col("replaced_by").isin(list(begun))).hint("rebalance", "replaced_by")
        kept.write.partitionBy("replaced_by").mode("overwrite").parquet(path)

    def replaced(self, entry: dict, name: str) -> DataFrame | None:
        """What a recorded delivery replaced in a table; None if it left the table alone."""
        own, together = f"{entry['undo_path']}/{name}", self._together(entry["undo_path"], name)
        if store.path_exists(self.spark, f"{own}/_SUCCESS"):
            return self.spark.read.parquet(own)
        part = f"{together}/replaced_by={entry['file_date']}"
        if store.path_exists(self.spark, f"{together}/_SUCCESS") and store.path_exists(self.spark, part):
            return self.spark.read.parquet(part)
        return None

    def delivered(self, name: str, dates: list[str]) -> DataFrame:
        """All rows that begun deliveries brought to a keyed table, also those that a later one of them replaced."""
        rows = self.read(name)
        for file_date in dates:
            if (replaced := self.replaced(self._begun[file_date], name)) is not None:
                rows = rows.unionByName(replaced.where("existed").select(*rows.columns))
        return rows.where(F.col("file_date").isin(dates))

    def mark_applied(self, file_date: str, counts) -> None:
        """Log a completed delivery with the row count of every stored table after it.

        A delivery applied again replaces its rows."""
        rows = self.spark.createDataFrame(
            [(file_date, name, int(n)) for name, n in counts], "file_date string, table_name string, row_count bigint"
        ).withColumn("applied_at", F.current_timestamp())
        store.overwrite_partitions(rows, self.applied_path, APPLIED)
