"""Feeds "as ingested", computed in one pass over every delivery.

The ingestion jobs apply deliveries one by one; these views give the same rows
declaratively, so analyses need not replay deliveries:

* facts: within each delivery, keys with a NULL part or conflicting values are left
  out and identical repeats count once; across deliveries the latest one wins per key.
  Results are first reduced to the lowest ``resultId`` per race and driver in each
  delivery.
* dimensions: the rows of the feed's latest delivery, exact copies counted once.

Column names stay as delivered (``raceId``, ``driverId`` ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import any_null
from pitwall.operators.keys import classify_keys, keep_lowest
from pitwall.sources.feeds import feed as lookup_feed
from pitwall.sources.readers import FeedTables


def latest_wins(df: DataFrame, keys) -> DataFrame:
    """Per key, the row of the latest ``file_date`` (ties, which the key checks rule out,
    fall to the other columns so the result never depends on file order)."""
    rest = [c for c in df.columns if c not in keys and c != "file_date"]
    w = Window.partitionBy(*keys).orderBy(F.col("file_date").desc(), *[F.col(c).asc_nulls_first() for c in rest])
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def dedupe_per_delivery(results: DataFrame) -> DataFrame:
    """Lowest resultId per (delivery, raceId, driverId); NULL ids form their own group.

    A hash aggregate taking the smallest (resultId, other columns) struct of each group:
    partial aggregation keeps it cheap, and ties fall to the other columns."""
    group = ["file_date", "raceId", "driverId"]
    rest = [c for c in results.columns if c not in group]
    picked = results.groupBy(*group).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) if c in rest else F.col(c) for c in results.columns])


def latest_good_rows(rows: DataFrame, keys) -> DataFrame:
    """Per key, the row of the latest delivery in which the key is unambiguous.

    Same rule as the ingestion jobs: NULL key parts are dropped; in a delivery where a
    key has rows that differ, the key's rows are left out; identical repeats count once;
    the latest remaining delivery wins.  Rows move once, as they are, and are sorted once by
    key and delivery.  Keys with a race and a driver move by these two, so that what follows
    per race and driver finds its rows in place."""
    keys = list(keys)
    values = F.struct(*[c for c in rows.columns if c not in keys and c != "file_date"])
    car = [c for c in keys if c in ("raceId", "driverId")]
    placed = rows.where(~any_null(keys)).repartition(*(car if len(car) == 2 else keys))
    delivered = Window.partitionBy(*keys, "file_date")
    good = placed.withColumn("_same", F.min(values).over(delivered) == F.max(values).over(delivered)).where("_same")
    later = F.lead(F.lit(True)).over(Window.partitionBy(*keys).orderBy("file_date"))
    return good.withColumn("_later", later).where("_later is null").select(*rows.columns)


def results_as_ingested(feeds: FeedTables) -> DataFrame:
    """One row per (resultId, raceId): the latest delivery's version after dedupe."""
    f = lookup_feed("results")
    return latest_good_rows(dedupe_per_delivery(feeds.table(f)), f.raw_keys)


def facts_as_ingested(feeds: FeedTables, name: str) -> DataFrame:
    """Pit stops, lap times or qualifying as the ingestion jobs leave them."""
    f = lookup_feed(name)
    if name == "results":
        return results_as_ingested(feeds)
    return latest_good_rows(feeds.table(f), f.raw_keys)


def good_rows(rows: DataFrame, raw_keys) -> DataFrame:
    """Rows that pass the per-delivery key checks, identical repeats once."""
    return _good_rows(rows, raw_keys)


def _good_rows(rows: DataFrame, raw_keys) -> DataFrame:
    labelled = classify_keys(rows, ["file_date", *raw_keys], "_reason")
    return labelled.where(F.col("_reason").isNull()).drop("_reason")


def latest_dimension(feeds: FeedTables, name: str, columns=None) -> DataFrame:
    """A dimension feed as of its latest delivery, exact copies counted once.

    ``columns`` projects before the copies are removed, so the scan reads only them."""
    df = feeds.latest(name)
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def race_years(feeds: FeedTables) -> DataFrame:
    """(raceId, race_year, circuitId) from the latest races delivery."""
    return latest_dimension(feeds, "races", ["raceId", "year", "circuitId"]).select(
        "raceId", F.col("year").alias("race_year"), "circuitId")


def results_with_season(feeds: FeedTables) -> DataFrame:
    """Ingested results of known races, with their season (unknown races drop out)."""
    return results_as_ingested(feeds).join(race_years(feeds).drop("circuitId"), "raceId")


def one_result_per_driver(results: DataFrame) -> DataFrame:
    """The lowest resultId per race and driver, for pairing with other feeds."""
    return keep_lowest(results, ["raceId", "driverId"], "resultId")
