"""Ingestion: one delivery of one feed into its processed table.

Dimensions (circuits, races, constructors, drivers) are replaced whole by every
delivery.  Facts (results, pit stops, lap times, qualifying) are upserted by key:

1. results only: keep the lowest ``resultId`` per race and driver within the delivery;
2. classify keys: identical repeats count once; rows with a NULL key part, or whose key
   repeats with different values, are rejected to the quarantine table;
3. rename to the processed names and stamp lineage (``data_source``, ``ingestion_date``,
   and ``file_date`` where the table keeps it);
4. upsert on the key, rewriting only the partitions the delivery touches.

When several deliveries are due, each feed is loaded for all of them in one pass
(:func:`ingest_deliveries`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from pitwall.functions.columns import full_name, race_start
from pitwall.operators import tables as store
from pitwall.operators.keys import REJECTED, classify_keys, keep_lowest, label_lowest, split_rejects
from pitwall.plans.layout import Warehouse
from pitwall.sources.feeds import FEEDS, Feed, feed as lookup_feed
from pitwall.sources.readers import check_file_date

DEFAULT_DATA_SOURCE = "racing-archive"
REASON = "reject_reason"


def load_time(now: Column | None = None) -> Column:
    """The load time stamped on rows: the given clock, or the query's start time."""
    return now if now is not None else F.current_timestamp()


def conform(df: DataFrame, f: Feed, data_source: str, now: Column | None = None, also=()) -> DataFrame:
    """Raw delivery rows -> processed columns: renames, derived columns, lineage; ``also``: further columns."""
    cols = []
    for out, raw in f.columns:
        if raw is not None:
            cols.append(F.col(raw).alias(out))
        elif f.name == "drivers" and out == "name":
            cols.append(full_name("name.forename", "name.surname").alias("name"))
        else:
            raise ValueError(f"{f.name}: no rule derives column {out!r}")
    if f.name == "races":
        cols += [load_time(now).alias("ingestion_date"), race_start("date", "time").alias("race_timestamp")]
    else:
        cols.append(F.lit(data_source).alias("data_source"))
        if f.keep_file_date:
            cols.append(F.col("file_date"))
        cols.append(load_time(now).alias("ingestion_date"))
    return df.select(*cols, *also)


def dedupe_results(raw: DataFrame) -> DataFrame:
    """Keep the lowest resultId per race and driver (NULL ids form their own group)."""
    return keep_lowest(raw, ["raceId", "driverId"], "resultId")


def row_json(columns) -> Column:
    """The named columns as one JSON object, NULL values written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def quarantine_rows(rejects: DataFrame, feed_name: str, columns) -> DataFrame:
    return rejects.select(
        F.lit(feed_name).alias("feed"),
        F.col("file_date"),
        F.col(REASON).alias("reason"),
        row_json(columns).alias("row_json"),
    )


def classify_fact_delivery(raw: DataFrame, f: Feed) -> DataFrame:
    """Every raw row of a fact delivery, labelled with ``reject_reason``.

    NULL: write it; ``null_key`` / ``conflicting_key``: quarantine it; ``identical_repeat``
    or (results only) ``superseded`` by a lower resultId for the same race and driver:
    drop it.  Keeping every row labelled lets one grouped count report the whole job."""
    rows = raw.select(*f.raw_columns, "file_date")
    if f.name != "results":
        return classify_keys(rows, f.raw_keys, REASON, keep_repeats=True)
    labelled = label_lowest(rows, ["raceId", "driverId"], "resultId", REASON)
    kept = labelled.where(F.col(REASON).isNull()).drop(REASON)
    dropped = labelled.where(F.col(REASON).isNotNull())
    return classify_keys(kept, f.raw_keys, REASON, keep_repeats=True).unionByName(dropped)


def ingest_dimension(raw: DataFrame, f: Feed, wh: Warehouse, data_source: str, now=None) -> dict:
    wh.remember(f.table)
    store.refresh(conform(raw, f, data_source, now), wh.path(f.table), wh.spec(f.table))
    # the new table's row count comes from the Parquet footers of the files just written
    n = wh.read(f.table).count()
    return {"table_name": f.table, "rows_read": n, "rows_written": n, "rows_quarantined": 0}


def label_counts(labelled: DataFrame, partition: Column):
    """One small job: rows per label, and the partitions the rows to write touch.

    Returns ({label: rows}, [partition values of rows to write])."""
    rows = labelled.groupBy(F.col(REASON), partition.alias("_part")).count().collect()
    counts: dict = {}
    parts = set()
    for reason, part, n in rows:
        counts[reason] = counts.get(reason, 0) + n
        if reason is None:
            parts.add(part)
    return counts, store.sort_values(parts)


def ingest_fact(raw: DataFrame, f: Feed, wh: Warehouse, file_date: str, data_source: str, now=None) -> dict:
    spec = wh.spec(f.table)
    labelled = classify_fact_delivery(raw, f).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts, parts = label_counts(labelled, spec.partition_value(F.col("raceId")))
        rows_read = sum(counts.values())
        good, bad = split_rejects(labelled, REASON)
        rejected = sum(v for k, v in counts.items() if k in REJECTED)
        written = counts.get(None, 0)
        if rejected:
            wh.write_quarantine(f.table, quarantine_rows(bad, f.name, f.raw_columns))
        else:
            wh.clear_quarantine(f.table, file_date)
        if written:
            rows = conform(good, f, data_source, now)
            wh.remember(f.table, rows, parts)
            store.upsert(wh.spark, rows, wh.path(f.table), spec, parts)
    finally:
        labelled.unpersist()
    return {"table_name": f.table, "rows_read": rows_read, "rows_written": written,
            "rows_quarantined": rejected}


def key_versions(wh: Warehouse, name: str, rows: DataFrame, partitions, combine=None) -> DataFrame:
    """Stored rows of a keyed table and those of several deliveries, ``since`` each, put in order by key.

    A row holds from the delivery that brought it ``until`` the next one with its key; ``is_new`` marks
    the first row of a key. ``combine``: window by key -> columns that a row takes from earlier ones."""
    spec = wh.spec(name)
    typed = rows.select(*(F.col(c.name).cast(c.dataType).alias(c.name) for c in spec.schema), "since")
    by_key = Window.partitionBy(*spec.keys).orderBy("since")
    versions = wh.read(name, partitions).withColumn("since", F.lit("")).unionByName(typed).withColumns(
        {"until": F.lead("since").over(by_key), "is_new": F.row_number().over(by_key) == 1})
    return versions.withColumns(combine(by_key)) if combine else versions


def write_versions(wh: Warehouse, name: str, versions: DataFrame, dates: list[str]) -> dict[str, int]:
    """Store the rows that hold after the last delivery, and set aside what each one replaced.

    ``versions`` must be persisted. Returns the table's row count after each delivery."""
    total = wh.read(name).count()
    found = versions.where("since != ''").groupBy("since").agg(F.count_if("is_new").alias("added")).collect()
    if found:
        # a row was replaced by the delivery that it held until; a new key had none before
        ended = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("by"), F.lit(True).alias("existed")))
        added = F.when(F.col("is_new") & (F.col("since") != ""), F.struct(F.col("since").alias("by"), F.lit(False).alias("existed")))
        rows = versions.select(*wh.spec(name).columns, F.explode(F.array_compact(F.array(ended, added))).alias("_how"))
        wh.remember_all(name, rows.select(*wh.spec(name).columns, "_how.existed", F.col("_how.by").alias("replaced_by")), dates)
        store.overwrite_partitions(versions.where("until is null"), wh.path(name), wh.spec(name))
    return {d: total + sum(r["added"] for r in found if r["since"] <= d) for d in dates}


def merge_deliveries(wh: Warehouse, name: str, feed_name: str, rows: DataFrame, keys, columns, race_id: str, dates: list[str],
                     conformed, combine=None, before_write=None) -> dict[str, int]:
    """Merge the rows of several begun deliveries into a keyed table in one pass; its row count after each.

    The result is that of merging them one by one. Keys are checked within each delivery; ``columns``
    of rejected rows go to the quarantine. ``conformed`` gives rows the table's columns and ``since``.
    ``before_write`` is called with all versions and the partitions that they come from."""
    labelled = classify_keys(rows, [*keys, "file_date"], REASON).persist(StorageLevel.MEMORY_AND_DISK)
    versions = None
    try:
        found = labelled.groupBy("file_date", F.col(REASON).isNull().alias("good"),
                                 wh.spec(name).partition_value(F.col(race_id)).alias("part")).count().collect()
        good, bad = split_rejects(labelled, REASON)
        rejected = {r["file_date"] for r in found if not r["good"]}
        if rejected:
            wh.write_quarantine(name, quarantine_rows(bad, feed_name, columns))
        for file_date in set(dates) - rejected:
            wh.clear_quarantine(name, file_date)
        parts = store.sort_values({r["part"] for r in found if r["good"]})
        if not parts:
            return dict.fromkeys(dates, wh.read(name).count())
        versions = key_versions(wh, name, conformed(good), parts, combine).persist(StorageLevel.MEMORY_AND_DISK)
        if before_write:
            before_write(versions, parts)
        return write_versions(wh, name, versions, dates)
    finally:
        labelled.unpersist()
        if versions is not None:
            versions.unpersist()


def ingest_fact_deliveries(source, wh: Warehouse, f: Feed, dates: list[str], data_source: str, now=None) -> dict[str, int]:
    """Load one fact feed of several begun deliveries in one pass; the table's row count after each."""
    rows = source.table(f).where(F.col("file_date").isin(dates)).select(*f.raw_columns, "file_date")
    if f.name == "results":
        rows = keep_lowest(rows, ["raceId", "driverId", "file_date"], "resultId")
    return merge_deliveries(wh, f.table, f.name, rows, f.raw_keys, f.raw_columns, "raceId", dates,
                            lambda good: conform(good, f, data_source, now, [F.col("file_date").alias("since")]))


def dimension_versions(source, wh: Warehouse, f: Feed, dates: list[str], data_source: str, now=None) -> DataFrame:
    """A dimension as each of several deliveries sent it, with the delivery as ``since``."""
    rows = conform(source.table(f).where(F.col("file_date").isin(dates)), f, data_source, now, [F.col("file_date").alias("since")])
    return rows.select(*(F.col(c.name).cast(c.dataType).alias(c.name) for c in wh.spec(f.table).schema), "since")


def ingest_dimension_deliveries(source, wh: Warehouse, f: Feed, dates: list[str], data_source: str, now=None) -> dict[str, int]:
    """Replace a dimension by that of the last of several begun deliveries; its row count after each."""
    rows = dimension_versions(source, wh, f, dates, data_source, now).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["since"]: r["count"] for r in rows.groupBy("since").count().collect()}
        follower = F.create_map(*(F.lit(d) for pair in zip(dates, dates[1:]) for d in pair))[F.col("since")]
        replaced = wh.read(f.table).withColumn("replaced_by", F.lit(dates[0])).unionByName(
            rows.where(F.col("since") != dates[-1]).withColumn("replaced_by", follower).drop("since"))
        wh.remember_all(f.table, replaced, dates)
        store.refresh(rows.where(F.col("since") == dates[-1]), wh.path(f.table), wh.spec(f.table))
    finally:
        rows.unpersist()
    return counts


def ingest_deliveries(source, wh: Warehouse, dates: list[str], data_source: str = DEFAULT_DATA_SOURCE,
                      now: Column | None = None) -> dict[str, dict[str, int]]:
    """Load all eight feeds of several begun deliveries; row count of each processed table after each delivery."""
    load = {"dimension": ingest_dimension_deliveries, "fact": ingest_fact_deliveries}
    feeds = sorted(FEEDS.values(), key=lambda f: f.name != "lap_times")  # the largest first
    counts = run_together([lambda f=f: load[f.kind](source, wh, f, dates, data_source, now) for f in feeds], len(feeds))
    return {f.table: n for f, n in zip(feeds, counts)}


def ingest_feed(source, wh: Warehouse, feed_name, file_date: str,
                data_source: str = DEFAULT_DATA_SOURCE, now: Column | None = None) -> dict:
    """Load one delivery of one feed; returns rows read, written and quarantined.

    ``source`` is a :class:`~pitwall.sources.readers.FeedTables` or
    :class:`~pitwall.sources.readers.DeliveryFolders`."""
    f = feed_name if isinstance(feed_name, Feed) else lookup_feed(feed_name)
    raw = source.delivery(f, check_file_date(file_date))
    if f.kind == "dimension":
        return ingest_dimension(raw, f, wh, data_source, now)
    return ingest_fact(raw, f, wh, file_date, data_source, now)


def run_together(tasks, workers: int = 4) -> list:
    """Run independent jobs from a few threads so Spark schedules them side by side
    (each writes its own table); results come back in task order, and the first
    failure is raised once all have finished."""
    from pyspark import InheritableThread

    results: list = [None] * len(tasks)
    errors: list = []

    def run(i, task):
        try:
            results[i] = task()
        except BaseException as exc:
            errors.append(exc)

    pending = list(enumerate(tasks))
    while pending:
        batch, pending = pending[:workers], pending[workers:]
        threads = [InheritableThread(target=run, args=item) for item in batch]
        for t in threads:
            t.start()
        for t in threads:
            t.join()
    if errors:
        raise errors[0]
    return results


def ingest_all_feeds(source, wh: Warehouse, file_date: str, data_source: str = DEFAULT_DATA_SOURCE,
                     now: Column | None = None) -> list[dict]:
    """The eight ingestion jobs of one delivery; each writes its own table, so they run side
    by side (dimensions in the first wave)."""
    return run_together([lambda f=f: ingest_feed(source, wh, f, file_date, data_source, now) for f in FEEDS.values()])
