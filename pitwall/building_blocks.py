"""The operators the jobs are made of, each run on its own over the tables.

Every function takes (spark, source_dir) like :mod:`pitwall.jobs` and returns a
DataFrame, so each step can be checked and timed in isolation: projections, filters,
joins, aggregates, ranks, sorts, column functions, sinks and catalog objects.  Inputs
are the feed tables, or the warehouse replayed from them (see :func:`pitwall.jobs.warehouse`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import jobs
from pitwall.functions import columns as C
from pitwall.operators import tables as store
from pitwall.operators.keys import classify_keys, keep_lowest, split_rejects
from pitwall.plans import presentation, reports
from pitwall.plans.asof import dedupe_per_delivery
from pitwall.plans.ingest import DEFAULT_DATA_SOURCE, REASON, classify_fact_delivery, conform, load_time
from pitwall.plans.layout import PRESENTATION, PROCESSED
from pitwall.plans.quality import latest_file_date
from pitwall.session import scratch_root
from pitwall.sources.feeds import FEEDS


def _scored(spark, source_dir) -> DataFrame:
    return jobs.warehouse(spark, source_dir).read("calculated_race_results")


def _race_results(spark, source_dir) -> DataFrame:
    return jobs.warehouse(spark, source_dir).read("race_results")


# ---------------------------------------------------------------- stored tables


def scan_table_path(spark, source_dir):
    """A stored table read by its location with the declared schema."""
    wh = jobs.warehouse(spark, source_dir)
    return store.read_table(spark, wh.path("results"), wh.spec("results"))


def scan_table_name(spark, source_dir):
    """A stored table registered in the catalog and read by name."""
    wh = jobs.warehouse(spark, source_dir)
    store.register(spark, "processed", "results", wh.path("results"), wh.spec("results"))
    return spark.table("processed.results").select(*wh.spec("results").columns)


def write_full_refresh(spark, source_dir):
    """Each circuits delivery written over the table in turn; the last one remains."""
    feeds = jobs.feeds(spark, source_dir)
    path, spec = jobs.run_folder(spark, "circuits"), PROCESSED["circuits"]
    for file_date in feeds.file_dates("circuits"):
        store.refresh(conform(feeds.delivery("circuits", file_date), FEEDS["circuits"], DEFAULT_DATA_SOURCE),
                      path, spec)
    return store.read_table(spark, path, spec)


def write_partitioned_refresh(spark, source_dir):
    """Each races delivery replacing a season-partitioned table; the last one remains."""
    feeds = jobs.feeds(spark, source_dir)
    path, spec = jobs.run_folder(spark, "races"), PROCESSED["races"]
    for file_date in feeds.file_dates("races"):
        store.refresh(conform(feeds.delivery("races", file_date), FEEDS["races"], DEFAULT_DATA_SOURCE), path, spec)
    return store.read_table(spark, path, spec)


def upsert_all_columns(spark, source_dir):
    """Each results delivery (lowest resultId per race and driver) upserted whole by key."""
    feeds = jobs.feeds(spark, source_dir)
    path, spec = jobs.run_folder(spark, "results-upsert"), PROCESSED["results"]
    f = FEEDS["results"]
    for file_date in feeds.file_dates("results"):
        rows = dedupe_per_delivery(feeds.delivery(f, file_date).select(*f.raw_columns, "file_date"))
        store.upsert(spark, conform(rows, f, DEFAULT_DATA_SOURCE), path, spec)
    return store.read_table(spark, path, spec)


def upsert_selected_columns(spark, source_dir):
    """Each delivery's scored finishes merged updating only position and scores."""
    feeds = jobs.feeds(spark, source_dir)
    path, spec = jobs.run_folder(spark, "scored-merge"), PRESENTATION["calculated_race_results"]
    for file_date in feeds.file_dates("results"):
        delivered, _ = split_rejects(classify_fact_delivery(feeds.delivery("results", file_date), FEEDS["results"]), REASON)
        results, races, drivers, constructors = (
            conform(rows, FEEDS[name], DEFAULT_DATA_SOURCE)
            for name, rows in [("results", delivered), *((n, feeds.delivery(n, file_date)) for n in ("races", "drivers", "constructors"))])
        batch, _ = split_rejects(classify_keys(presentation.scored_finishes(results, races, drivers, constructors), spec.keys, REASON), REASON)
        store.merge_update(spark, batch, path, spec, ["position", "points", "calculated_points"], load_time())
    return store.read_table(spark, path, spec)


def overwrite_partitions(spark, source_dir):
    """Each races delivery replacing only the seasons it holds (dynamic partition overwrite)."""
    feeds = jobs.feeds(spark, source_dir)
    path, spec = jobs.run_folder(spark, "races-by-season"), PROCESSED["races"]
    for file_date in feeds.file_dates("races"):
        store.overwrite_partitions(conform(feeds.delivery("races", file_date), FEEDS["races"],
                                           DEFAULT_DATA_SOURCE), path, spec)
    return store.read_table(spark, path, spec)


def drop_partitions(spark, source_dir):
    """Results partitioned by race, with the races of the latest results delivery dropped."""
    from pitwall.plans.alternatives import drop_and_append_results, drop_races, results_by_race

    feeds = jobs.feeds(spark, source_dir)
    path, spec = jobs.run_folder(spark, "results-by-race"), results_by_race(feeds)
    drop_and_append_results(spark, feeds, path)
    latest = feeds.file_dates("results")[-1]
    races = feeds.delivery("results", latest).select(F.col("raceId").alias("race_id")).distinct()
    store.append(drop_races(spark, path, spec, races), path, spec)
    return store.read_table(spark, path, spec)


def append_partitioned(spark, source_dir):
    """Results appended into race partitions after dropping the ones each delivery reloads."""
    from pitwall.plans.alternatives import drop_and_append_results

    return drop_and_append_results(spark, jobs.feeds(spark, source_dir), jobs.run_folder(spark, "results-append"))


# ---------------------------------------------------------------- catalog objects


def layer_database(spark, source_dir):
    """The processed and presentation layers as databases of named tables; rows per table."""
    wh = jobs.warehouse(spark, source_dir)
    frames = []
    for layer, names in (("processed", PROCESSED), ("presentation", PRESENTATION)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{scratch_root(spark)}/{layer}.db'")
        for name in names:
            store.register(spark, layer, name, wh.path(name), wh.spec(name))
            frames.append(spark.table(f"{layer}.{name}").agg(
                F.lit(layer).alias("database"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def create_typed_table(spark, source_dir):
    """An empty typed table declared up front; a later write must fit its types."""
    spec = PRESENTATION["calculated_race_results"]
    path = jobs.run_folder(spark, "typed")
    spark.sql("CREATE DATABASE IF NOT EXISTS `presentation_typed` "
              f"LOCATION '{scratch_root(spark)}/presentation_typed.db'")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    # the definition from an earlier run points at that run's folder; files stay where they are
    spark.sql("DROP TABLE IF EXISTS presentation_typed.calculated_race_results")
    spark.sql(f"CREATE TABLE IF NOT EXISTS presentation_typed.calculated_race_results ({cols}) "
              f"USING parquet LOCATION '{path}'")
    spark.table("presentation_typed.calculated_race_results").count()
    _scored(spark, source_dir).select(*spec.columns).write.insertInto("presentation_typed.calculated_race_results")
    return spark.table("presentation_typed.calculated_race_results")


def recreate_external_table(spark, source_dir):
    """Delivered circuits named as a table of two columns, then again with all of them: the second
    definition replaces the first and the files are untouched."""
    f = FEEDS["circuits"]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS raw_redefined LOCATION '{scratch_root(spark)}/pitwall-raw-redefined.db'")
    for columns in (2, len(f.schema.fields)):
        spark.sql("DROP TABLE IF EXISTS raw_redefined.circuits")
        spark.catalog.createTable("raw_redefined.circuits", path=jobs.feeds(spark, source_dir).path(f), source="parquet", schema=T.StructType(f.schema.fields[:columns]))
    return spark.table("raw_redefined.circuits")


def temp_view(spark, source_dir):
    """Scored finishes named as a view, then queried with SQL."""
    _scored(spark, source_dir).createOrReplaceTempView("scored_finishes")
    return spark.sql(
        "SELECT driver_name, count(1) AS total_races, sum(calculated_points) AS total_points "
        "FROM scored_finishes GROUP BY driver_name"
    )


# ---------------------------------------------------------------- projections and filters


def project_columns(spark, source_dir):
    """The circuits columns the processed table keeps, renamed, for every delivery."""
    f = FEEDS["circuits"]
    return jobs.feeds(spark, source_dir).table(f).select(
        *[F.col(raw).alias(out) for out, raw in f.columns], "file_date")


def drop_columns(spark, source_dir):
    """Constructors of every delivery without their url."""
    return jobs.feeds(spark, source_dir).table("constructors").drop("url")


def rename_columns(spark, source_dir):
    """Results with snake_case names (fastestLapSpeed keeps its name)."""
    f = FEEDS["results"]
    return jobs.feeds(spark, source_dir).table(f).withColumnsRenamed({raw: out for out, raw in f.columns})


def stamp_lineage(spark, source_dir):
    """Circuits of every delivery with constant data_source and their delivery label."""
    return jobs.feeds(spark, source_dir).table("circuits").withColumns(
        {"data_source": F.lit(DEFAULT_DATA_SOURCE)})


def stamp_ingestion_time(spark, source_dir):
    """Circuits of every delivery with the load time."""
    return jobs.feeds(spark, source_dir).table("circuits").withColumn("ingestion_date", load_time())


def partition_column_last(spark, source_dir):
    """Processed races with the partition column moved to the end."""
    races = jobs.warehouse(spark, source_dir).read("races")
    return races.select(*[c for c in races.columns if c != "race_year"], "race_year")


def filter_equals(spark, source_dir):
    """race_results rows of the latest delivery."""
    return _race_results(spark, source_dir).where(F.col("file_date") == latest_file_date(jobs.feeds(spark, source_dir)))


def filter_in_list(spark, source_dir):
    """race_results rows of the seasons the latest results delivery touched."""
    feeds = jobs.feeds(spark, source_dir)
    rr = _race_results(spark, source_dir)
    seasons = [r[0] for r in presentation.affected_seasons(rr, feeds.file_dates("results")[-1]).collect()]
    return rr.where(F.col("race_year").isin(seasons))


def filter_conjunction(spark, source_dir):
    """Top-ten finishes of the latest results delivery (NULL positions drop out)."""
    feeds = jobs.feeds(spark, source_dir)
    res = jobs.warehouse(spark, source_dir).read("results")
    return res.where((F.col("position") <= 10) & (F.col("file_date") == feeds.file_dates("results")[-1]))


def filter_between(spark, source_dir):
    """Scored finishes of seasons 2011 to 2020, both included."""
    return _scored(spark, source_dir).where(F.col("race_year").between(2011, 2020))


# ---------------------------------------------------------------- joins


def join_race_circuit(spark, source_dir):
    """Races with their circuit (inner join: races at unknown circuits drop out)."""
    wh = jobs.warehouse(spark, source_dir)
    races, circuits = wh.read("races").alias("r"), wh.read("circuits").alias("c")
    return races.join(circuits, F.col("r.circuit_id") == F.col("c.circuit_id")).select(
        "r.race_id", "r.race_year", F.col("r.name").alias("race_name"), "c.location")


def join_results_snowflake(spark, source_dir):
    """Results with race, circuit, driver and team attributes."""
    wh = jobs.warehouse(spark, source_dir)
    return presentation.enrich_results(wh.read("results"), wh.read("races"), wh.read("circuits"),
                                       wh.read("drivers"), wh.read("constructors"), load_time())


def join_results_star(spark, source_dir):
    """Top-ten finishes with driver, team and race, without circuits."""
    wh = jobs.warehouse(spark, source_dir)
    return presentation.scored_finishes(wh.read("results"), wh.read("races"), wh.read("drivers"),
                                        wh.read("constructors"))


def semi_join_leaders(spark, source_dir):
    """Scored finishes of the ten best-ranked drivers only."""
    scored = _scored(spark, source_dir)
    leaders = reports.ranked_drivers(scored).where(F.col("driver_rank") <= 10).select("driver_name")
    return scored.join(leaders, "driver_name", "left_semi")


# ---------------------------------------------------------------- aggregates, ranks, sorts


def dedupe_by_key(spark, source_dir):
    """Results with one row per delivery, race and driver: the lowest resultId."""
    return dedupe_per_delivery(jobs.feeds(spark, source_dir).table("results"))


def distinct_values(spark, source_dir):
    """Distinct seasons of race_results rows."""
    return _race_results(spark, source_dir).select("race_year").distinct()


def group_sum(spark, source_dir):
    """Total points per season and team."""
    return _race_results(spark, source_dir).groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"))


def group_count_if(spark, source_dir):
    """Wins per season and driver (0 when there are none)."""
    return _race_results(spark, source_dir).groupBy("race_year", "driver_name").agg(C.wins().alias("wins"))


def group_count_sum_avg(spark, source_dir):
    """Finishes, total and mean score per driver."""
    return _scored(spark, source_dir).groupBy("driver_name").agg(*C.measures())


def having_min_count(spark, source_dir):
    """Teams with at least 100 scored finishes."""
    return _scored(spark, source_dir).groupBy("team_name").agg(*C.measures()).where(F.col("total_races") >= 100)


def rank_within_group(spark, source_dir):
    """Driver standings recomputed from race_results: rank within each season."""
    return presentation.driver_standings_rows(_race_results(spark, source_dir))


def rank_over_aggregate(spark, source_dir):
    """Drivers with at least 50 scored finishes ranked by mean score."""
    return reports.ranked_drivers(_scored(spark, source_dir))


def sort_descending(spark, source_dir):
    """Teams by total score, highest first (ties by name)."""
    return reports.dominance(_scored(spark, source_dir), "team_name", 1)


def sort_mixed(spark, source_dir):
    """Per-season driver measures by season ascending, then mean score descending."""
    out = _scored(spark, source_dir).groupBy("race_year", "driver_name").agg(*C.measures())
    return out.orderBy("race_year", F.desc("avg_points"), F.asc_nulls_first("driver_name"))


def top_k_with_ties(spark, source_dir):
    """The five best-ranked teams, ties included (can be more than five rows)."""
    return reports.ranked_teams(_scored(spark, source_dir)).where(F.col("team_rank") <= 5)


# ---------------------------------------------------------------- column functions


def struct_field(spark, source_dir):
    """Forename and surname pulled out of the drivers' name struct."""
    return jobs.feeds(spark, source_dir).table("drivers").select(
        "driverId", F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"))


def concat_name(spark, source_dir):
    """Full driver names; NULL when either part is NULL."""
    return jobs.feeds(spark, source_dir).table("drivers").select("driverId", "file_date",
                                                                 C.full_name().alias("name"))


def combine_date_time(spark, source_dir):
    """Race start instants from date and time text (NULL for invalid times)."""
    return jobs.feeds(spark, source_dir).table("races").select(
        "raceId", "file_date", "date", "time", C.race_start().alias("race_timestamp"))


def win_flag(spark, source_dir):
    """TRUE for a win, NULL otherwise, per race_results row."""
    return _race_results(spark, source_dir).select("race_id", "driver_name", "position",
                                                   C.win_flag().alias("win"))


def position_score(spark, source_dir):
    """10 points for first place down to 1 for tenth, over classified results."""
    res = jobs.warehouse(spark, source_dir).read("results").where(F.col("position") <= 10)
    return res.select("result_id", "race_id", "position", C.position_score().alias("calculated_points"))


def truncate_points(spark, source_dir):
    """FLOAT points stored as INT, dropping the fraction."""
    res = jobs.warehouse(spark, source_dir).read("results")
    return res.select("result_id", "race_id", "points", C.truncate_to_int("points").alias("points_int"))


# ---------------------------------------------------------------- entry points


def ingest_batch(spark, source_dir):
    """All eight feeds of the latest delivery loaded again; counts per processed table."""
    return jobs.ingest_delivery(spark, source_dir)


def refresh_affected_seasons(spark, source_dir):
    """Standings refreshed for the latest results delivery; the rows of the seasons it touched."""
    wh = jobs.warehouse(spark, source_dir)
    latest = jobs.feeds(spark, source_dir).file_dates("results")[-1]
    presentation.refresh_driver_standings(wh, latest)
    seasons = presentation.affected_seasons(wh.read("race_results"), latest)
    return wh.read("drivers_standings").join(seasons, "race_year", "left_semi")
