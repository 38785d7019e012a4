"""Entry points that run whole deliveries.

* :func:`ingest_delivery` - the eight ingestion jobs of one delivery.
* :func:`refresh_presentation` - the four reporting tables of one delivery.
* :func:`process_delivery` - both, after checking that the delivery is complete.
* :func:`replay_all_deliveries` - every delivery in date order, resuming after the last
  completed one; each completed delivery is logged with the tables' row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import presentation
from pitwall.plans.ingest import DEFAULT_DATA_SOURCE, ingest_all_feeds, ingest_deliveries
from pitwall.plans.layout import APPLIED, PRESENTATION, PROCESSED, Warehouse
from pitwall.operators import tables as store
from pitwall.sources.feeds import DIMENSIONS, FEEDS
from pitwall.sources.readers import DeliveryFolders, FeedTables, check_file_date

INGEST_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
REFRESH_SCHEMA = "table_name string, rows_written bigint, seasons_refreshed bigint"
COUNT_SCHEMA = "table_name string, row_count bigint"

STORED_TABLES = list(PROCESSED) + list(PRESENTATION)


class IncompleteDelivery(RuntimeError):
    """A delivery lacks one of its feeds and must not be applied."""


def check_complete(source, file_date: str) -> None:
    """Refuse a delivery that lacks a feed.

    Raw folders must hold all eight files; feed tables must hold dimension rows for the
    date (dimensions are resent in full, and refreshing from nothing would empty them)."""
    if isinstance(source, DeliveryFolders):
        missing = [f.name for f in FEEDS.values()
                   if not store.path_exists(source.spark, source.path(f, file_date))]
        if missing:
            raise IncompleteDelivery(f"delivery {file_date} lacks {', '.join(missing)}")
        return
    if missing := missing_dimensions(source, [file_date])[file_date]:
        raise IncompleteDelivery(f"delivery {file_date} lacks {', '.join(missing)}")


def missing_dimensions(source: FeedTables, dates: list[str]) -> dict[str, list[str]]:
    """The dimensions that each delivery lacks, found in one job."""
    parts = [source.table(f).where(F.col("file_date").isin(dates)).select("file_date", F.lit(f.name).alias("feed")) for f in DIMENSIONS]
    present = {tuple(r) for r in reduce(DataFrame.unionByName, parts).distinct().collect()}
    return {d: [f.name for f in DIMENSIONS if (d, f.name) not in present] for d in dates}


def ingest_delivery_stats(source, wh: Warehouse, file_date: str,
                          data_source: str = DEFAULT_DATA_SOURCE, now: Column | None = None) -> list[dict]:
    check_complete(source, check_file_date(file_date))
    wh.begin(file_date)
    return ingest_all_feeds(source, wh, file_date, data_source, now)


def ingest_delivery(spark: SparkSession, source, wh: Warehouse, file_date: str,
                    data_source: str = DEFAULT_DATA_SOURCE, now: Column | None = None) -> DataFrame:
    """Load all eight feeds of one delivery; one row of counts per processed table."""
    stats = ingest_delivery_stats(source, wh, file_date, data_source, now)
    return spark.createDataFrame(
        [(s["table_name"], s["rows_read"], s["rows_written"], s["rows_quarantined"]) for s in stats],
        INGEST_SCHEMA,
    )


def refresh_presentation(spark: SparkSession, wh: Warehouse, file_date: str,
                         now: Column | None = None) -> DataFrame:
    """Refresh the four reporting tables for one ingested delivery."""
    wh.begin(check_file_date(file_date))
    stats = presentation.refresh_presentation(wh, file_date, now)
    return spark.createDataFrame(
        [(s["table_name"], s["rows_written"], s["seasons_refreshed"]) for s in stats], REFRESH_SCHEMA
    )


def table_counts(wh: Warehouse) -> list[tuple[str, int]]:
    """Row count of every stored table (0 for a table not yet created), in one job."""
    parts = [wh.read(name).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
             for name in STORED_TABLES if wh.exists(name)]
    found = {}
    if parts:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        found = {r[0]: r[1] for r in union.collect()}
    return [(name, int(found.get(name, 0))) for name in STORED_TABLES]


def apply_delivery(source, wh: Warehouse, file_date: str, data_source: str = DEFAULT_DATA_SOURCE,
                   now: Column | None = None, digest: str | None = None) -> list[tuple[str, int]]:
    """Ingest and refresh one delivery, log it as applied, return table row counts.

    ``digest`` says what the delivery holds, for finding later whether it has changed."""
    check_complete(source, file_date)
    entry = wh.begin(file_date, digest)
    ingest_all_feeds(source, wh, file_date, data_source, now)
    presentation.refresh_presentation(wh, file_date, now)
    return _applied(wh, entry, table_counts(wh), digest)


def _applied(wh: Warehouse, entry: dict, counts: list[tuple[str, int]], digest: str | None) -> list[tuple[str, int]]:
    """Log a begun delivery as applied, with the row counts of all tables after it."""
    wh.mark_applied(entry["file_date"], counts)
    wh.record(entry | {"state": "applied", "digest": digest or entry["digest"]})
    return counts


def apply_deliveries(source: FeedTables, wh: Warehouse, digests: dict[str, str], data_source: str = DEFAULT_DATA_SOURCE,
                     now: Column | None = None) -> None:
    """Apply several deliveries, given with their digests, in date order.

    Even a small delivery touches most races, so applying them one by one would rewrite most of
    every table for each. All tables are therefore loaded for all of them in one pass. All are
    begun before that, so a run that was cut off can be taken back. An incomplete delivery is
    refused once those before it are applied."""
    due = [check_file_date(d) for d in sorted(digests)]
    lacking = missing_dimensions(source, due) if due else {}
    dates = due[:next((i for i, d in enumerate(due) if lacking[d]), len(due))]
    if len(dates) == 1:
        apply_delivery(source, wh, dates[0], data_source, now, digests[dates[0]])
    elif dates:
        begun = wh.begin_all({d: digests[d] for d in dates})
        try:
            counts = ingest_deliveries(source, wh, dates, data_source, now)
            counts |= presentation.refresh_deliveries(source, wh, dates, data_source, now)
            for file_date in dates:
                presentation.refresh_presentation(wh, file_date, now)
                _applied(wh, begun[file_date], [(name, counts[name][file_date]) for name in STORED_TABLES], digests[file_date])
        finally:
            wh.refreshed.clear()
    if len(dates) < len(due):
        check_complete(source, due[len(dates)])


def process_delivery(spark: SparkSession, source, wh: Warehouse, file_date: str,
                     data_source: str = DEFAULT_DATA_SOURCE, now: Column | None = None) -> DataFrame:
    """One new delivery end to end; row count of each of the twelve stored tables after it."""
    counts = apply_delivery(source, wh, check_file_date(file_date), data_source, now)
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def replay_all_deliveries(spark: SparkSession, source: FeedTables, wh: Warehouse,
                          data_source: str = DEFAULT_DATA_SOURCE, now: Column | None = None,
                          up_to: str | None = None) -> DataFrame:
    """Apply every delivery in ascending ``file_date`` order, skipping logged ones.

    Returns (file_date, table_name, row_count) for every applied delivery, read from the
    log, so a resumed run reports the same rows as an uninterrupted one."""
    dates = source.all_file_dates()
    if up_to is not None:
        dates = [d for d in dates if d <= check_file_date(up_to)]
    done = wh.applied()
    for file_date in dates:
        if file_date not in done:
            apply_delivery(source, wh, file_date, data_source, now)
    log = store.read_table(spark, wh.applied_path, APPLIED)
    return log.where(F.col("file_date").isin(dates)).select("file_date", "table_name", "row_count")
