"""Checks on deliveries: keys, orphans, namesakes, late and corrected rows, changes.

These read the feed tables directly (every delivery) and return small reports.  All
are aggregates or joins on keys; per-feed reports are unions of per-feed aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import any_null, full_name
from pitwall.plans.asof import dedupe_per_delivery, latest_dimension, results_as_ingested
from pitwall.sources.feeds import DIMENSIONS, FACTS, FEEDS
from pitwall.sources.readers import FeedTables, check_file_date

# Merge key of each raw feed, as the pre-write check sees it.
DELIVERY_KEYS = {f.name: f.raw_keys for f in FEEDS.values()}


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def latest_file_date(feeds: FeedTables) -> str:
    """The newest delivery label found in any feed."""
    dates = feeds.all_file_dates()
    if not dates:
        raise ValueError("no deliveries found")
    return dates[-1]


def validate_delivery_keys(feeds: FeedTables, file_date: str | None = None) -> DataFrame:
    """Rows, NULL keys, repeated keys and identical repeats of every feed in one delivery."""
    d = check_file_date(file_date) if file_date else latest_file_date(feeds)
    frames = []
    for name, keys in DELIVERY_KEYS.items():
        f = FEEDS[name]
        rows = feeds.delivery(f, d).drop("file_date")
        copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = copies.groupBy(*keys).agg(
            F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_repeats")
        )
        frames.append(per_key.agg(
            F.lit(name).alias("feed"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(any_null(keys), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count(F.when(~any_null(keys) & (F.col("_rows") > 1), True)).cast("bigint").alias("repeated_keys"),
            F.coalesce(F.sum("_repeats"), F.lit(0)).cast("bigint").alias("identical_repeats"),
        ))
    return _union(frames)


def orphan_results(feeds: FeedTables) -> DataFrame:
    """Ingested results whose race, driver or team is unknown to the latest dimensions."""
    res = results_as_ingested(feeds).select("resultId", "raceId", "driverId", "constructorId")
    races = latest_dimension(feeds, "races", [F.col("raceId").alias("_r")])
    drivers = latest_dimension(feeds, "drivers", [F.col("driverId").alias("_d")])
    teams = latest_dimension(feeds, "constructors", [F.col("constructorId").alias("_c")])
    j = (res.join(races, res["raceId"] == races["_r"], "left")
         .join(drivers, res["driverId"] == drivers["_d"], "left")
         .join(teams, res["constructorId"] == teams["_c"], "left"))
    missing = F.filter(
        F.array(
            F.when(F.col("_r").isNull(), F.lit("race")),
            F.when(F.col("_d").isNull(), F.lit("driver")),
            F.when(F.col("_c").isNull(), F.lit("constructor")),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select("resultId", "raceId", "driverId", "constructorId", missing.alias("missing")).where(
        F.size("missing") > 0
    )


def namesake_drivers(feeds: FeedTables) -> DataFrame:
    """Full names held by two or more driver ids, and races where two of them met."""
    drivers = latest_dimension(feeds, "drivers", ["driverId", full_name().alias("driver_name")])
    drivers = drivers.where(F.col("driver_name").isNotNull())
    names = drivers.groupBy("driver_name").agg(
        F.sort_array(F.collect_set("driverId")).alias("driver_ids")
    ).where(F.size("driver_ids") >= 2)
    holders = drivers.join(names.select("driver_name"), "driver_name")
    res = results_as_ingested(feeds).select("raceId", "driverId")
    met = (res.join(holders, "driverId").groupBy("driver_name", "raceId")
           .agg(F.countDistinct("driverId").alias("_n")).where(F.col("_n") >= 2)
           .groupBy("driver_name").agg(F.count(F.lit(1)).alias("shared_races")))
    return names.join(met, "driver_name", "left").select(
        "driver_name", "driver_ids", F.coalesce(F.col("shared_races"), F.lit(0)).alias("shared_races")
    )


def delivery_row_counts(feeds: FeedTables) -> DataFrame:
    """Rows (repeats included) and distinct races per feed and delivery."""
    frames = []
    for f in FEEDS.values():
        df = feeds.table(f)
        races = (F.countDistinct("raceId") if "raceId" in df.columns else F.lit(None)).cast("bigint")
        frames.append(df.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("rows"), races.alias("distinct_races")
        ).select(F.lit(f.name).alias("feed"), "file_date", "rows", "distinct_races"))
    return _union(frames)


def late_fact_rows(feeds: FeedTables) -> DataFrame:
    """Fact rows delivered after the first delivery that carried results for their race."""
    first = feeds.table("results").where(F.col("raceId").isNotNull()).groupBy("raceId").agg(
        F.min("file_date").alias("_first")
    )
    frames = []
    for f in FACTS:
        rows = feeds.table(f).select("raceId", "file_date").where(F.col("raceId").isNotNull())
        late = rows.join(first, "raceId").where(F.col("file_date") > F.col("_first"))
        frames.append(late.groupBy("raceId", "file_date").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(f.name).alias("feed"), "raceId", "file_date", "rows"))
    return _union(frames)


def corrected_results(feeds: FeedTables) -> DataFrame:
    """Results resent by a later delivery with changed values: old and new position and points."""
    rows = dedupe_per_delivery(feeds.table("results")).distinct()
    values = [c for c in rows.columns if c not in ("resultId", "raceId", "file_date")]
    w = Window.partitionBy("resultId", "raceId").orderBy("file_date")
    prev = rows.select(
        "*",
        F.lag("file_date").over(w).alias("old_file_date"),
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in values],
    )
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values])
    return prev.where(F.col("old_file_date").isNotNull() & changed).select(
        "resultId", "raceId", "file_date", "old_file_date",
        F.col("_old_position").alias("old_position"), F.col("position").alias("new_position"),
        F.col("_old_points").alias("old_points"), F.col("points").alias("new_points"),
    )


def dedupe_results_batch(feeds: FeedTables) -> DataFrame:
    """Race-and-driver pairs repeated within a results delivery, and which row survives."""
    rows = feeds.table("results")
    grouped = rows.groupBy("file_date", "raceId", "driverId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("resultId")).alias("_ids"),
    ).where(F.col("rows") > 1)
    return grouped.select(
        "file_date", "raceId", "driverId", "rows",
        F.col("_ids")[0].alias("kept_result_id"),
        F.slice("_ids", 2, F.size("_ids")).alias("dropped_result_ids"),
    )


DIMENSION_IDS = {"circuits": "circuitId", "races": "raceId", "constructors": "constructorId",
                 "drivers": "driverId"}


def _as_text(df: DataFrame, c: str):
    field = df.schema[c].dataType
    if field.typeName() == "struct":
        return [(f"{c}.{sub.name}", F.col(c).getField(sub.name).cast("string")) for sub in field.fields]
    return [(c, F.col(c).cast("string"))]


def dimension_changes(feeds: FeedTables) -> DataFrame:
    """Attribute changes of dimension rows between consecutive deliveries of each id."""
    frames = []
    for f in DIMENSIONS:
        id_col = DIMENSION_IDS[f.name]
        rows = feeds.table(f).where(F.col(id_col).isNotNull()).distinct()
        pairs = [p for c in rows.columns if c not in (id_col, "file_date") for p in _as_text(rows, c)]
        texts = rows.select(id_col, "file_date", *[e.alias(n) for n, e in pairs])
        dates = texts.select(id_col, "file_date").distinct()
        w = Window.partitionBy(id_col).orderBy("file_date")
        steps = dates.select(id_col, "file_date", F.lag("file_date").over(w).alias("_prev")).where(
            F.col("_prev").isNotNull()
        )
        new = texts.alias("n")
        old = texts.alias("o")
        j = (steps.alias("s")
             .join(new, (F.col(f"n.{id_col}") == F.col(f"s.{id_col}")) & (F.col("n.file_date") == F.col("s.file_date")))
             .join(old, (F.col(f"o.{id_col}") == F.col(f"s.{id_col}")) & (F.col("o.file_date") == F.col("s._prev"))))
        diffs = F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(f"o.`{n}`").alias("old_value"),
                     F.col(f"n.`{n}`").alias("new_value"))
            for n, _ in pairs
        ])
        exploded = j.select(
            F.lit(f.name).alias("feed"), F.col(f"s.{id_col}").alias("id"), F.col("s.file_date").alias("file_date"),
            F.explode(diffs).alias("_d"),
        ).where(~F.col("_d.old_value").eqNullSafe(F.col("_d.new_value")))
        frames.append(exploded.select("feed", "id", "file_date", "_d.column_name", "_d.old_value",
                                      "_d.new_value").distinct())
    return _union(frames)


def quarantined_rows(feeds: FeedTables) -> DataFrame:
    """The rows each fact upsert rejects over all deliveries, with the reason and the row
    as JSON (what the ingestion jobs write to the quarantine table)."""
    from pitwall.plans.ingest import REASON, quarantine_rows
    from pitwall.operators.keys import REJECTED

    frames = []
    for f in FACTS:
        labelled = classify_fact_delivery_all(feeds, f)
        bad = labelled.where(F.col(REASON).isin(*REJECTED))
        frames.append(quarantine_rows(bad, f.name, f.raw_columns))
    return _union(frames)


def classify_fact_delivery_all(feeds: FeedTables, f) -> DataFrame:
    """Labels of :func:`pitwall.plans.ingest.classify_fact_delivery`, for every delivery at once
    (the delivery label joins the key, so deliveries never mix)."""
    from pitwall.operators.keys import classify_keys, label_lowest
    from pitwall.plans.ingest import REASON

    rows = feeds.table(f).select(*f.raw_columns, "file_date")
    keys = ["file_date", *f.raw_keys]
    if f.name != "results":
        return classify_keys(rows, keys, REASON, keep_repeats=True)
    labelled = label_lowest(rows, ["file_date", "raceId", "driverId"], "resultId", REASON)
    kept = labelled.where(F.col(REASON).isNull()).drop(REASON)
    dropped = labelled.where(F.col(REASON).isNotNull())
    return classify_keys(kept, keys, REASON, keep_repeats=True).unionByName(dropped)


def trace_results(feeds: FeedTables) -> DataFrame:
    """Where every delivered result ended on its way into race_results, one row per delivery and result.

    ``fate`` is the first that applies: ``duplicate`` (a lower resultId of the same race and driver came
    with it), ``unknown`` (its race, circuit, driver or team did not), ``quarantined`` (no driver name, or
    other rows for the same name and race), ``replaced`` by the delivery in ``replaced_by``, or ``current``."""
    one_entry = Window.partitionBy("file_date", "raceId", "driverId")
    own = ["resultId", "raceId", "driverId", "constructorId", "position", "grid", "fastestLap", "time", "points"]
    results = feeds.table("results").select("file_date", *own).distinct().withColumn("_first", F.min("resultId").over(one_entry) == F.col("resultId"))
    races = feeds.table("races").select("file_date", "raceId", "circuitId").distinct()
    circuits = feeds.table("circuits").select("file_date", "circuitId").distinct()
    drivers = feeds.table("drivers").select("file_date", "driverId", full_name().alias("driver_name"), "number", "nationality").distinct()
    teams = feeds.table("constructors").select("file_date", "constructorId", F.col("name").alias("team")).distinct()
    known = (results.where("_first").join(races, ["file_date", "raceId"]).join(circuits, ["file_date", "circuitId"])
             .join(drivers, ["file_date", "driverId"]).join(teams, ["file_date", "constructorId"]))

    # a key is written if all its rows are equal in what race_results stores
    key = ["driver_name", "raceId"]
    values = F.struct("number", "nationality", "position", "team", "grid", "fastestLap", "time", "points")
    written = known.where("driver_name is not null").groupBy(*key, "file_date").agg(F.min(values).alias("_a"), F.max(values).alias("_b")).where(F.col("_a").eqNullSafe(F.col("_b")))
    following = F.lead("file_date").over(Window.partitionBy(*key).orderBy("file_date"))
    written = written.select(*key, "file_date", following.alias("replaced_by"), F.lit(True).alias("_written"))

    named = known.select("file_date", "resultId", *key).distinct().join(written, [*key, "file_date"], "left").select(
        "file_date", "resultId", F.lit(True).alias("_known"), "_written", "replaced_by")
    fate = (F.when(~F.col("_first"), "duplicate").when(F.col("_known").isNull(), "unknown").when(F.col("_written").isNull(), "quarantined")
            .when(F.col("replaced_by").isNotNull(), "replaced").otherwise("current"))
    return results.join(named, ["file_date", "resultId"], "left").select(
        "file_date", "resultId", "raceId", "driverId", "points", fate.alias("fate"), "replaced_by")
