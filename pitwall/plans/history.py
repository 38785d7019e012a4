"""Keeping the stored tables in step with deliveries that are added, changed or withdrawn.

Every applied delivery leaves a record of what it held and of the rows that it replaced
(:class:`~pitwall.plans.layout.Warehouse`). So the last delivery can be taken back by
restoring those rows, and an earlier one by taking back all later ones and applying them
again. Deliveries before it are never read or applied again.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import tables as store
from pitwall.plans.ingest import DEFAULT_DATA_SOURCE, run_together
from pitwall.plans.layout import APPLIED, PRESENTATION, PROCESSED, Warehouse
from pitwall.plans.pipeline import STORED_TABLES, apply_deliveries
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import FeedTables

#: Columns that say when a row was written.
AUDIT = ("ingestion_date", "created_date", "updated_date")
CHANGES_SCHEMA = "file_date string, change string, applied boolean"
DIFFERENCE_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_restored bigint"


class UnknownDelivery(ValueError):
    """No feed holds rows of this delivery."""


def _leaves(schema: T.StructType, prefix: str = "") -> list[str]:
    """Names of all columns and of the fields within structs."""
    out = []
    for field in schema.fields:
        out.append(prefix + field.name)
        if isinstance(field.dataType, T.StructType):
            out += _leaves(field.dataType, f"{prefix}{field.name}.")
    return out


def delivery_digests(source: FeedTables) -> dict[str, str]:
    """What every delivery holds, as a digest over its rows in all feeds.

    Each feed is read once and summed up by delivery. The order of rows doesn't matter;
    repeats and NULLs do. Two sums of 64-bit hashes and the count stand for the rows."""

    def sums(f) -> list:
        rows = source.table(f)
        leaves = _leaves(rows.schema)
        # hashes skip NULLs, so a text of flags says where they are
        nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in leaves))
        values = [F.col(c) for c in leaves if not isinstance(rows.select(c).schema[0].dataType, T.StructType)]
        total = lambda seed: F.sum(F.xxhash64(F.lit(seed), nulls, *values).cast("decimal(38,0)"))
        found = rows.where("file_date is not null").groupBy("file_date").agg(F.count("*"), total(1), total(2)).collect()
        return [(r[0], f"{f.name}:{r[1]}:{r[2]}:{r[3]}") for r in found]

    parts = defaultdict(list)
    for found in run_together([lambda f=f: sums(f) for f in FEEDS.values()]):
        for file_date, text in found:
            parts[file_date].append(text)
    return {d: hashlib.sha256("\n".join(sorted(texts)).encode()).hexdigest() for d, texts in parts.items()}


def take_back(wh: Warehouse, file_date: str) -> None:
    """Restore all stored tables to what they were before a delivery.

    It must be the last one whose changes the tables hold. Cut off half-way, it can be repeated."""
    entry = wh.deliveries()[file_date]
    before = set(entry["tables_before"].split(","))

    def restore(name: str) -> None:
        spec, path, rows = wh.spec(name), wh.path(name), wh.replaced(entry, name)
        if name not in before:
            if wh.exists(name):
                store.refresh(store.empty(wh.spark, spec.schema), path, spec)
        elif wh.exists(name) and rows is not None:
            if spec.keys:
                store.restore_keys(wh.spark, rows, path, spec)
            else:
                store.refresh(rows, path, spec)
        wh.clear_quarantine(name, file_date)

    run_together([lambda name=name: restore(name) for name in STORED_TABLES])
    if store.table_exists(wh.spark, wh.applied_path):
        store.empty_partitions(wh.spark, wh.applied_path, APPLIED, [file_date])
    wh.record(entry | {"state": "withdrawn"})


def held(wh: Warehouse) -> dict[str, dict]:
    """Records of the deliveries whose changes the tables hold, wholly or in part."""
    return {d: entry for d, entry in wh.deliveries().items() if entry["state"] != "withdrawn"}


def catch_up(source: FeedTables, wh: Warehouse, data_source: str = DEFAULT_DATA_SOURCE,
             now: Column | None = None) -> list[tuple[str, str, bool]]:
    """Bring the stored tables up to date with the deliveries as they are now.

    Returns (file_date, change, applied) for every delivery of either state. From the earliest
    one that is new, changed or vanished on, what was applied is taken back and what is there
    now is applied in order; earlier deliveries are left alone. A second call applies none."""
    present, known = delivery_digests(source), held(wh)

    def change(d: str) -> str:
        if d not in present:
            return "vanished"
        if d not in known or known[d]["state"] != "applied":
            return "new"
        return "same" if known[d]["digest"] == present[d] else "changed"

    changes = {d: change(d) for d in sorted({*present, *known})}
    first = next((d for d, what in changes.items() if what != "same"), None)
    again = [d for d in changes if first is not None and d >= first]
    for d in reversed(again):
        # a delivery that was cut off and hasn't changed is carried on with instead
        if d in known and not (d == again[0] and changes[d] == "new" and known[d]["digest"] == present[d] and max(known) == d):
            take_back(wh, d)
    apply_deliveries(source, wh, {d: present[d] for d in again if d in present}, data_source, now)
    return [(d, what, d in again and d in present) for d, what in changes.items()]


def withdraw(source: FeedTables, wh: Warehouse, file_date: str, data_source: str = DEFAULT_DATA_SOURCE,
             now: Column | None = None) -> None:
    """Leave all stored tables as if a delivery had never arrived; its raw rows stay where they are.

    Later deliveries are taken back as well and applied again. A delivery that the tables don't
    hold is an error and changes nothing."""
    known = held(wh)
    if file_date not in known:
        raise UnknownDelivery(f"no delivery {file_date!r} has been applied")
    later = [d for d in sorted(known) if d > file_date]
    for d in [*reversed(later), file_date]:
        take_back(wh, d)
    apply_deliveries(source, wh, {d: known[d]["digest"] for d in later}, data_source, now)


def branch(wh: Warehouse, root: str) -> Warehouse:
    """A copy of all stored tables and records, to change without touching the original.

    Rows set aside for taking deliveries back are only read, so both share them."""
    copy = Warehouse(wh.spark, root, wh.bucket_width)

    def copied(name: str) -> None:
        if wh.exists(name):
            store.refresh(wh.read(name), copy.path(name), copy.spec(name))

    run_together([lambda name=name: copied(name) for name in STORED_TABLES])
    logs = [(wh.applied_path, copy.applied_path), (wh.deliveries_path, copy.deliveries_path)]
    for path, target in logs + [(wh.quarantine_path(name), copy.quarantine_path(name)) for name in STORED_TABLES]:
        if store.table_exists(wh.spark, path):
            wh.spark.read.parquet(path).write.partitionBy("file_date").parquet(target)
    return copy


def difference(before: Warehouse, after: Warehouse) -> DataFrame:
    """Per stored table, its rows in both states and how many of each state the other lacks.

    Whole rows are compared, but for load times. One shuffle per table adds up how often a row
    occurs in each state."""
    parts = []
    for name in [*PROCESSED, *PRESENTATION]:
        columns = [c for c in before.spec(name).columns if c not in AUDIT]
        rows = before.read(name).select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
        rows = rows.union(after.read(name).select(*columns, F.lit(0), F.lit(1)))
        met = rows.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        more = lambda a, b: total(F.greatest(F.col(a) - F.col(b), F.lit(0)))
        parts.append(met.agg(total("_old"), total("_new"), more("_old", "_new"), more("_new", "_old")).select(F.lit(name), "*"))
    counts = run_together([lambda p=p: p.first() for p in parts])
    return before.spark.createDataFrame([tuple(r) for r in counts], DIFFERENCE_SCHEMA)


def stored_states(wh: Warehouse, name: str) -> DataFrame:
    """The rows of a keyed table as they stood after every applied delivery, with ``file_date``.

    Nothing is computed again: each delivery set aside the rows that it replaced, so a row was
    valid from the delivery that wrote its key until the next one that did."""
    spec, known = wh.spec(name), held(wh)
    dates = sorted(known)
    made = next((d for d in reversed(dates) if name not in known[d]["tables_before"].split(",")), None)
    if made is None:
        return store.empty(wh.spark, spec.schema).withColumn("file_date", F.lit(""))
    ended = wh.read(name).withColumns({"existed": F.lit(True), "until": F.lit(None).cast("string")})
    for d in dates:
        if (replaced := wh.replaced(known[d], name)) is not None:
            ended = ended.unionByName(replaced.withColumn("until", F.lit(d)))
    by_key = Window.partitionBy(*spec.keys).orderBy(F.asc_nulls_last("until"))
    since = F.coalesce(F.lag("until").over(by_key), F.lit(made))
    every = F.filter(F.array(*map(F.lit, dates)), lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return ended.withColumn("since", since).where("existed").select(*spec.columns, F.explode(every).alias("file_date"))


def standings_history(wh: Warehouse) -> DataFrame:
    """Both standings of every season as they stood after each delivery, with the rank after the one before."""
    dates = sorted(held(wh))
    before = F.get(F.array(*map(F.lit, dates)) if dates else F.array(F.lit("")), F.array_position(F.array(*map(F.lit, dates)), F.col("file_date")).cast("int") - 2)
    drivers = stored_states(wh, "drivers_standings").select("file_date", F.lit("drivers").alias("standings"), "race_year", F.col("driver_name").alias("name"), "driver_nationality", "total_points", "wins", "rank")
    teams = stored_states(wh, "constructors_standing").select("file_date", F.lit("constructors"), "race_year", "team", F.lit(None).cast("string"), "total_points", "wins", "rank")
    rows = drivers.union(teams).where("race_year is not null")
    by_row = Window.partitionBy("standings", "race_year", "name", "driver_nationality").orderBy("file_date")
    followed = F.lag("file_date").over(by_row) == before
    return rows.withColumn("previous_rank", F.when(followed, F.lag("rank").over(by_row)))
