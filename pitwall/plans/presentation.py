"""Reporting tables, refreshed per delivery from the processed layer.

* ``race_results``: a delivery's results with race, circuit, driver and team
  attributes; upserted on (driver_name, race_id).
* ``drivers_standings`` / ``constructors_standing``: season points, wins and rank,
  recomputed from all race_results rows of the seasons the delivery touches only.
* ``calculated_race_results``: top-ten finishes scored 10 down to 1 for every era;
  merged on (driver_id, race_id), updating only the score columns of known rows.

The transforms are pure functions of DataFrames; ``refresh_*`` functions read the
warehouse, apply them and write.  Dimension joins are plain equi-joins: Spark
broadcasts a dimension only when its measured size is under the broadcast threshold
and otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score, truncate_to_int, wins
from pitwall.operators import tables as store
from pitwall.operators.keys import REJECTED, classify_keys, split_rejects
from pitwall.operators.merge import upsert_rows
from pitwall.operators.ranks import with_rank
from pitwall.plans.ingest import (REASON, dimension_versions, key_versions, label_counts, load_time, merge_deliveries,
                                  quarantine_rows, run_together, write_versions)
from pitwall.plans.layout import Warehouse
from pitwall.sources.feeds import FEEDS

UPDATED_SCORES = ["position", "points", "calculated_points"]  # what a later delivery changes in a scored finish
SCORED_POSITIONS = 10  # finishes scored by calculated_race_results: 10 points for 1st ... 1 for 10th


# ---------------------------------------------------------------- pure transforms


def _same(left: str, right: str, key: str, dated: bool) -> Column:
    """Equal keys and, if ``dated``, rows of one delivery."""
    same = F.col(f"{left}.{key}") == F.col(f"{right}.{key}")
    return same & (F.col("res.file_date") == F.col(f"{right}.since")) if dated else same


def enrich_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                   constructors: DataFrame, now: Column, dated: bool = False) -> DataFrame:
    """Results joined to race, circuit, driver and team (inner joins: orphans drop out).

    ``dated``: the other tables hold a row per delivery (``since``); a result meets those of its own."""
    r = results.alias("res")
    ra = races.alias("ra")
    ci = circuits.alias("ci")
    dr = drivers.alias("dr")
    co = constructors.alias("co")
    joined = (
        r.join(ra, _same("res", "ra", "race_id", dated))
        .join(ci, _same("ra", "ci", "circuit_id", dated))
        .join(dr, _same("res", "dr", "driver_id", dated))
        .join(co, _same("res", "co", "constructor_id", dated))
    )
    return joined.select(
        F.col("res.race_id").alias("race_id"),
        F.col("ra.race_year").alias("race_year"),
        F.col("ra.name").alias("race_name"),
        F.col("ra.race_timestamp").alias("race_date"),
        F.col("dr.name").alias("driver_name"),
        F.col("dr.number").alias("driver_number"),
        F.col("ci.location").alias("circuit_location"),
        F.col("dr.nationality").alias("driver_nationality"),
        F.col("res.position").alias("position"),
        F.col("co.name").alias("team"),
        F.col("res.grid").alias("grid"),
        F.col("res.fastest_lap").alias("fastest_lap"),
        F.col("res.time").alias("race_time"),
        F.col("res.points").alias("points"),
        F.col("res.file_date").alias("file_date"),
        now.alias("created_date"),
    )


def standings(race_results: DataFrame, entity_cols, also=()) -> DataFrame:
    """Points, wins and rank per season and entity (and ``also`` by these columns).

    Rank is within the season by total points then wins, both descending; ties
    share a rank and leave a gap."""
    entity_cols = list(entity_cols)
    totals = race_results.groupBy(*also, "race_year", *entity_cols).agg(
        F.sum("points").cast("double").alias("total_points"),
        wins("position").alias("wins"),
    )
    return with_rank(totals, [*also, "race_year"], ["total_points", "wins"])


def driver_standings_rows(race_results: DataFrame, also=()) -> DataFrame:
    return standings(race_results, ["driver_name", "driver_nationality"], also)


def constructor_standings_rows(race_results: DataFrame, also=()) -> DataFrame:
    return standings(race_results, ["team"], also)


def scored_finishes(results: DataFrame, races: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, cutoff: int = SCORED_POSITIONS, dated: bool = False) -> DataFrame:
    """Top-``cutoff`` finishes (NULL positions excluded) with a score of cutoff+1-position.

    ``dated``: as in :func:`enrich_results`; the rows then have their ``file_date``.

    Joins drivers, teams and races but not circuits, so a race at an unknown circuit
    is still scored.  FLOAT points are stored as INT, truncated toward zero."""
    r = results.where(F.col("position") <= cutoff).alias("res")
    joined = (
        r.join(drivers.alias("dr"), _same("res", "dr", "driver_id", dated))
        .join(constructors.alias("co"), _same("res", "co", "constructor_id", dated))
        .join(races.alias("ra"), _same("res", "ra", "race_id", dated))
    )
    return joined.select(
        F.col("ra.race_year").alias("race_year"),
        F.col("co.name").alias("team_name"),
        F.col("res.driver_id").alias("driver_id"),
        F.col("dr.name").alias("driver_name"),
        F.col("res.race_id").alias("race_id"),
        F.col("res.position").alias("position"),
        truncate_to_int("res.points").alias("points"),
        position_score("res.position", cutoff).alias("calculated_points"),
        *([F.col("res.file_date").alias("file_date")] if dated else []),
    )


# ---------------------------------------------------------------- refresh jobs


def _delivery_results(wh: Warehouse, file_date: str) -> DataFrame:
    return wh.read("results").where(F.col("file_date") == F.lit(file_date))


def _write_batch(wh: Warehouse, table: str, batch: DataFrame, keys, file_date: str):
    """Label a batch's keys and quarantine rejects (NULL key parts, keys repeated with
    different values).  Returns (good rows, rows written, rows rejected, labelled batch);
    the caller unpersists the labelled batch after writing."""
    cols = [c for c in batch.columns if c not in ("created_date", "updated_date")]
    labelled = classify_keys(batch.select(*cols), keys, REASON).persist()
    counts, parts = label_counts(labelled, wh.spec(table).partition_value())
    good, bad = split_rejects(labelled, REASON)
    rejected = sum(v for k, v in counts.items() if k in REJECTED)
    if rejected:
        wh.write_quarantine(
            table, quarantine_rows(bad.withColumn("file_date", F.lit(file_date)), table, cols)
        )
    else:
        wh.clear_quarantine(table, file_date)
    return good, counts.get(None, 0), rejected, labelled, parts


def refresh_race_results(wh: Warehouse, file_date: str, now: Column | None = None) -> dict:
    """Upsert one delivery's enriched results; NULL or repeated keys are quarantined."""
    now = load_time(now)
    batch = enrich_results(
        _delivery_results(wh, file_date), wh.read("races"), wh.read("circuits"),
        wh.read("drivers"), wh.read("constructors"), now,
    )
    spec = wh.spec("race_results")
    good, written, rejected, labelled, parts = _write_batch(wh, "race_results", batch, spec.keys, file_date)
    try:
        if written:
            wh.remember("race_results", good, parts)
            store.upsert(wh.spark, good.withColumn("created_date", now), wh.path("race_results"), spec, parts)
    finally:
        labelled.unpersist()
    return {"table_name": "race_results", "rows_written": written, "seasons_refreshed": 0,
            "rows_quarantined": rejected}


def affected_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct non-NULL seasons among race_results rows of one delivery."""
    return (race_results.where((F.col("file_date") == F.lit(file_date)) & F.col("race_year").isNotNull())
            .select("race_year").distinct())


def _refresh_standings(wh: Warehouse, table: str, file_date: str, rows_fn) -> dict:
    seasons = sorted(r[0] for r in affected_seasons(wh.read("race_results"), file_date).collect())
    if not seasons:
        return {"table_name": table, "rows_written": 0, "seasons_refreshed": 0, "rows_quarantined": 0}
    # Only the touched seasons are read and rewritten (race_results rows of those seasons).
    spec = wh.spec(table)
    # one row per entity and season of the touched seasons: small enough to keep in memory
    rows = rows_fn(wh.read("race_results").where(F.col("race_year").isin(seasons))).select(*spec.columns).persist()
    try:
        written = rows.count()
        wh.remember(table, rows, seasons)
        target = store.read_stored(wh.spark, wh.path(table), spec, seasons)
        merged = upsert_rows(target, rows, spec.keys)
        store.overwrite_partitions(merged, wh.path(table), spec)
    finally:
        rows.unpersist()
    return {"table_name": table, "rows_written": written, "seasons_refreshed": len(seasons),
            "rows_quarantined": 0}


def refresh_driver_standings(wh: Warehouse, file_date: str) -> dict:
    return _refresh_standings(wh, "drivers_standings", file_date, driver_standings_rows)


def refresh_constructor_standings(wh: Warehouse, file_date: str) -> dict:
    return _refresh_standings(wh, "constructors_standing", file_date, constructor_standings_rows)


def refresh_calculated_race_results(wh: Warehouse, file_date: str, now: Column | None = None) -> dict:
    """Merge one delivery's scored finishes; matched rows update their scores only."""
    now = load_time(now)
    batch = scored_finishes(
        _delivery_results(wh, file_date), wh.read("races"), wh.read("drivers"), wh.read("constructors")
    )
    spec = wh.spec("calculated_race_results")
    good, written, rejected, labelled, parts = _write_batch(wh, "calculated_race_results", batch,
                                                            spec.keys, file_date)
    try:
        if written:
            wh.remember("calculated_race_results", good, parts)
            store.merge_update(wh.spark, good, wh.path("calculated_race_results"), spec,
                               UPDATED_SCORES, now, parts)
        elif not wh.exists("calculated_race_results"):
            store.refresh(store.empty(wh.spark, spec.schema), wh.path("calculated_race_results"), spec)
    finally:
        labelled.unpersist()
    return {"table_name": "calculated_race_results", "rows_written": written, "seasons_refreshed": 0,
            "rows_quarantined": rejected}


def refresh_presentation(wh: Warehouse, file_date: str, now: Column | None = None) -> list[dict]:
    """The four reporting tables for one delivery; standings only after race_results.

    calculated_race_results needs only the processed layer, so it runs beside
    race_results; the two standings run side by side once race_results is written.
    Reports stored by :func:`refresh_deliveries` are not made again."""
    if file_date in wh.refreshed:
        return []

    def race_results_then_standings():
        first = refresh_race_results(wh, file_date, now)
        return [first] + run_together([lambda: refresh_driver_standings(wh, file_date),
                                       lambda: refresh_constructor_standings(wh, file_date)])

    chain, calculated = run_together([race_results_then_standings,
                                      lambda: refresh_calculated_race_results(wh, file_date, now)])
    return chain + [calculated]


def _standings_of_deliveries(wh: Warehouse, table: str, results: DataFrame, touched: list[tuple], rows_fn, dates: list[str]) -> dict[str, int]:
    """Standings of the seasons that each of several deliveries touched, from the results as they stood after it."""
    if not touched:
        return dict.fromkeys(dates, wh.read(table).count())
    due = wh.spark.createDataFrame(touched, "at string, season int")
    stood = (F.col("season") == F.col("race_year")) & (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("until") > F.col("at")))
    rows = rows_fn(results.join(F.broadcast(due), stood), ["at"]).withColumnRenamed("at", "since")
    versions = key_versions(wh, table, rows, sorted({season for _, season in touched})).persist()
    try:
        return write_versions(wh, table, versions, dates)
    finally:
        versions.unpersist()


def refresh_deliveries(source, wh: Warehouse, dates: list[str], data_source: str, now: Column | None = None) -> dict[str, dict[str, int]]:
    """Refresh the reporting tables for several begun and ingested deliveries in one pass.

    The tables are those of refreshing them one by one: a result meets the dimensions of its own
    delivery, and standings are made for the seasons of each delivery from the results as they
    stood after it. Returns the row count of each table after each delivery."""
    now = load_time(now)
    results = wh.delivered("results", dates)
    races, circuits, drivers, constructors = (
        dimension_versions(source, wh, FEEDS[name], dates, data_source, now) for name in ("races", "circuits", "drivers", "constructors"))
    counts: dict[str, dict[str, int]] = {}

    def standings_of(versions: DataFrame, parts) -> None:
        touched = [tuple(r) for r in versions.where("since != '' and race_year is not null").select("since", "race_year").distinct().collect()]
        spec = wh.spec("race_results")
        # a season may have races in partitions that no delivery touches
        others = store.read_stored(wh.spark, wh.path("race_results"), spec).where(~F.col(spec.partition_col).isin(parts))
        columns = [c for c in spec.columns if c != "file_date"]
        every = versions.select(*columns, "since", "until").unionByName(
            others.select(*columns, F.lit("").alias("since"), F.lit(None).cast("string").alias("until")))
        tables = {"drivers_standings": driver_standings_rows, "constructors_standing": constructor_standings_rows}
        found = run_together([lambda t=t, fn=fn: _standings_of_deliveries(wh, t, every, touched, fn, dates) for t, fn in tables.items()])
        counts.update(zip(tables, found))

    def race_results() -> None:
        rows = enrich_results(results, races, circuits, drivers, constructors, now, dated=True).drop("created_date")
        counts["race_results"] = merge_deliveries(
            wh, "race_results", "race_results", rows, wh.spec("race_results").keys, rows.columns, "race_id", dates,
            lambda good: good.withColumns({"created_date": now, "since": F.col("file_date")}), before_write=standings_of)

    def calculated() -> None:
        spec = wh.spec("calculated_race_results")
        rows = scored_finishes(results, races, drivers, constructors, dated=True)
        kept = [c for c in spec.columns if c not in (*spec.keys, *UPDATED_SCORES, "updated_date")]
        updated = F.when(F.col("since") == "", F.col("updated_date")).when(~F.col("is_new"), now)
        counts[spec.name] = merge_deliveries(
            wh, spec.name, spec.name, rows, spec.keys, [c for c in rows.columns if c != "file_date"], "race_id", dates,
            lambda good: good.withColumns({"created_date": now, "updated_date": F.lit(None), "since": F.col("file_date")}),
            combine=lambda by_key: {c: F.first(c).over(by_key) for c in kept} | {"updated_date": updated})
        if not wh.exists(spec.name):
            store.refresh(store.empty(wh.spark, spec.schema), wh.path(spec.name), spec)

    run_together([race_results, calculated])
    for name in {"drivers_standings", "constructors_standing"} - counts.keys():
        counts[name] = dict.fromkeys(dates, wh.read(name).count())
    wh.refreshed.update(dates)
    return counts
