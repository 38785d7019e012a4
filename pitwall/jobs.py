"""Runnable jobs: each takes a Spark session and the folder holding the feed tables
(``<folder>/<feed>.parquet``, every delivery in one table with a ``file_date`` column)
and returns a DataFrame.

Jobs about the maintained tables first bring a warehouse up to date by replaying every
delivery in order (ingest, then refresh the reporting tables).  The warehouse lives in
the shared folder named by ``spark.checkpoint.dir``, one for each input folder. While the
input files stay as they are, later jobs use it at once; when files are added or change,
only the deliveries from the first difference on are applied.  Analyses of the feeds read
them directly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import tables as store
from pitwall.plans import analytics, entries, forecast, history, laps, presentation, quality, reports, strategy, versions
from pitwall.plans import pipeline as pipe
from pitwall.plans.ingest import DEFAULT_DATA_SOURCE
from pitwall.plans.layout import APPLIED, Warehouse
from pitwall.session import fingerprint, scratch_root
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import FeedTables


# Version of the stored tables' layout and merge rules; a new version replays into a new
# folder instead of resuming one written under other rules.
LAYOUT_VERSION = "5"


def feeds(spark: SparkSession, source_dir: str) -> FeedTables:
    return FeedTables(spark, source_dir)


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """Where the warehouse of an input folder lives, under the shared scratch folder."""
    name = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, f"{scratch_root(spark)}/pitwall-warehouse/v{LAYOUT_VERSION}-{name}")


def warehouse(spark: SparkSession, source_dir: str, data_source: str = DEFAULT_DATA_SOURCE) -> Warehouse:
    """The warehouse of an input folder, brought up to date if a file was added, changed or removed."""
    wh, src = warehouse_for(spark, source_dir), feeds(spark, source_dir)
    state, last = fingerprint(spark, [src.path(f) for f in FEEDS.values()]), f"{wh.root}/_last_input"
    if store.path_exists(spark, last) and spark.read.text(last).first()[0] == state:
        return wh
    history.catch_up(src, wh, data_source)
    spark.createDataFrame([(state,)], "value string").coalesce(1).write.mode("overwrite").text(last)
    return wh


def _read(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return warehouse(spark, source_dir).read(name)

    job.__name__ = name
    job.__doc__ = f"The maintained ``{name}`` table after every delivery."
    return job


# ---------------------------------------------------------------- ingestion


def ingest_circuits(spark, source_dir):
    """Processed circuits: the latest delivery's rows, renamed, ``url`` dropped."""
    return warehouse(spark, source_dir).read("circuits")


def ingest_races(spark, source_dir):
    """Processed races with a UTC start timestamp, partitioned by season."""
    return warehouse(spark, source_dir).read("races")


def ingest_constructors(spark, source_dir):
    """Processed constructors of the latest delivery."""
    return warehouse(spark, source_dir).read("constructors")


def ingest_drivers(spark, source_dir):
    """Processed drivers with the name struct flattened to one string."""
    return warehouse(spark, source_dir).read("drivers")


def ingest_results(spark, source_dir):
    """Processed results after every delivery's dedupe and upsert."""
    return warehouse(spark, source_dir).read("results")


def ingest_pit_stops(spark, source_dir):
    """Processed pit stops, one row per race, driver and stop."""
    return warehouse(spark, source_dir).read("pitstops")


def ingest_lap_times(spark, source_dir):
    """Processed lap times, one row per race, driver and lap."""
    return warehouse(spark, source_dir).read("laptimes")


def ingest_qualifying(spark, source_dir):
    """Processed qualifying, one row per qualifying id and race."""
    return warehouse(spark, source_dir).read("qualifying")


def _latest(spark, source_dir) -> str:
    return quality.latest_file_date(feeds(spark, source_dir))


def ingest_delivery(spark, source_dir, file_date=None, data_source=DEFAULT_DATA_SOURCE):
    """Load all eight feeds of one delivery, the latest by default, (again); counts per processed table."""
    wh = warehouse(spark, source_dir, data_source)
    return pipe.ingest_delivery(spark, feeds(spark, source_dir), wh, file_date or _latest(spark, source_dir), data_source)


def replay_all_deliveries(spark, source_dir):
    """Row count of every stored table after each delivery, from the log of deliveries applied in order."""
    wh = warehouse(spark, source_dir)
    return store.read_table(spark, wh.applied_path, APPLIED).select("file_date", "table_name", "row_count")


def refresh_presentation(spark, source_dir, file_date=None):
    """Refresh the four reporting tables for one delivery, the latest by default; rows written per table."""
    wh = warehouse(spark, source_dir)
    return pipe.refresh_presentation(spark, wh, file_date or _latest(spark, source_dir))


def process_delivery(spark, source_dir, file_date=None, data_source=DEFAULT_DATA_SOURCE):
    """Ingest and refresh one delivery, the latest by default; row count of each stored table after it."""
    wh = warehouse(spark, source_dir, data_source)
    return pipe.process_delivery(spark, feeds(spark, source_dir), wh, file_date or _latest(spark, source_dir), data_source)


def withdraw_delivery(spark, source_dir, file_date=None):
    """Take one delivery, the latest by default, back out of a copy of the stored tables; what that changes per table."""
    wh = warehouse(spark, source_dir)
    file_date = file_date or max(history.held(wh), default=None)
    if file_date not in history.held(wh):
        raise history.UnknownDelivery(f"no delivery {file_date!r}")
    without = history.branch(wh, run_folder(spark, "withdrawn"))
    history.withdraw(feeds(spark, source_dir), without, file_date)
    return history.difference(wh, without)


def standings_history(spark, source_dir):
    """Both standings of every season as they stood after each delivery."""
    return history.standings_history(warehouse(spark, source_dir))


# ---------------------------------------------------------------- reporting tables

race_results = _read("race_results")
driver_standings = _read("drivers_standings")
constructor_standings = _read("constructors_standing")
calculated_race_results = _read("calculated_race_results")


def affected_seasons(spark, source_dir):
    """Seasons the latest delivery touched in race_results."""
    wh = warehouse(spark, source_dir)
    return presentation.affected_seasons(wh.read("race_results"), _latest(spark, source_dir))


def season_constructor_table(spark, source_dir, season: int = 2021):
    """Stored team standings of one season."""
    return reports.season_table(warehouse(spark, source_dir).read("constructors_standing"), season)


def season_champions(spark, source_dir):
    """Each season's champion driver or drivers."""
    st = warehouse(spark, source_dir).read("drivers_standings")
    return reports.champions(st, ["driver_name", "driver_nationality"])


def constructor_champions(spark, source_dir):
    """Each season's champion team or teams."""
    return reports.champions(warehouse(spark, source_dir).read("constructors_standing"), ["team"])


def _scored(spark, source_dir):
    return warehouse(spark, source_dir).read("calculated_race_results")


def dominant_drivers(spark, source_dir):
    """Drivers with at least 50 scored finishes in 2011-2020, by total score."""
    return reports.dominant_drivers(_scored(spark, source_dir))


def dominant_teams(spark, source_dir):
    """Teams with at least 100 scored finishes, by total score."""
    return reports.dominant_teams(_scored(spark, source_dir))


def ranked_drivers(spark, source_dir):
    """Drivers with at least 50 scored finishes ranked by mean score."""
    return reports.ranked_drivers(_scored(spark, source_dir))


def ranked_teams(spark, source_dir):
    """Teams with at least 100 scored finishes ranked by mean score."""
    return reports.ranked_teams(_scored(spark, source_dir))


def top_driver_trend(spark, source_dir):
    """Per-season measures of the ten best-ranked drivers."""
    return reports.top_driver_trend(_scored(spark, source_dir))


def top_team_trend(spark, source_dir):
    """Per-season measures of the five best-ranked teams."""
    return reports.top_team_trend(_scored(spark, source_dir))


def quarantine_bad_rows(spark, source_dir):
    """Rows the fact upserts rejected over all deliveries, from the quarantine table."""
    wh = warehouse(spark, source_dir)
    q = wh.read_quarantine(["results", "pitstops", "laptimes", "qualifying"])
    return q.select("feed", "file_date", "reason", "row_json")


# ---------------------------------------------------------------- analyses of the feeds


def _on_feeds(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(feeds(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


driver_career_summary = _on_feeds(analytics.driver_career_summary)
points_by_nationality = _on_feeds(analytics.points_by_nationality)
wins_by_circuit = _on_feeds(analytics.wins_by_circuit)
grid_to_finish_gain = _on_feeds(analytics.grid_to_finish_gain)
constructor_reliability = _on_feeds(analytics.constructor_reliability)
race_winning_margin = _on_feeds(analytics.race_winning_margin)
team_season_points_share = _on_feeds(analytics.team_season_points_share)
head_to_head_teammates = _on_feeds(analytics.head_to_head_teammates)
qualifying_vs_race = _on_feeds(analytics.qualifying_vs_race)
season_calendar = _on_feeds(analytics.season_calendar)
race_start_timestamps = _on_feeds(analytics.race_start_timestamps)

fastest_lap_per_race = _on_feeds(laps.fastest_lap_per_race)
driver_lap_pace = _on_feeds(laps.driver_lap_pace)
driver_consistency = _on_feeds(laps.driver_consistency)
lap_position_changes = _on_feeds(laps.lap_position_changes)
laps_led = _on_feeds(laps.laps_led)
leader_by_lap = _on_feeds(laps.leader_by_lap)
pit_stop_duration_rank = _on_feeds(laps.pit_stop_duration_rank)
pit_stop_summary_by_team = _on_feeds(laps.pit_stop_summary_by_team)
stint_pace = _on_feeds(laps.stint_pace)
race_entry_summary = _on_feeds(entries.race_entry_summary)
feed_disagreements = _on_feeds(entries.feed_disagreements)
standings_by_round = _on_feeds(entries.standings_by_round)
undercut_outcomes = _on_feeds(strategy.undercut_outcomes)
prerace_features = _on_feeds(forecast.prerace_features)
season_forecast = _on_feeds(forecast.season_forecast)
approx_lap_time_quantiles = _on_feeds(laps.approx_lap_time_quantiles)
approx_heavy_hitter_drivers = _on_feeds(laps.approx_heavy_hitter_drivers)
approx_distinct_drivers_per_season = _on_feeds(laps.approx_distinct_drivers_per_season)

validate_delivery_keys = _on_feeds(quality.validate_delivery_keys)
trace_results = _on_feeds(quality.trace_results)
orphan_results = _on_feeds(quality.orphan_results)
namesake_drivers = _on_feeds(quality.namesake_drivers)
delivery_row_counts = _on_feeds(quality.delivery_row_counts)
late_fact_rows = _on_feeds(quality.late_fact_rows)
corrected_results = _on_feeds(quality.corrected_results)
dedupe_results_batch = _on_feeds(quality.dedupe_results_batch)
dimension_changes = _on_feeds(quality.dimension_changes)


def dimension_history(spark, source_dir):
    """Every version of each circuit, race, team and driver with its period of validity."""
    return versions.write_history(feeds(spark, source_dir), run_folder(spark, "dimension-history"))


# ---------------------------------------------------------------- alternative loads


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared scratch location for one run's own output."""
    import uuid

    return f"{scratch_root(spark)}/pitwall-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def overwrite_result_partitions(spark, source_dir):
    """Results loaded by replacing whole races per delivery instead of merging."""
    from pitwall.plans import alternatives

    path = run_folder(spark, "results-by-overwrite")
    return alternatives.overwrite_result_partitions(spark, feeds(spark, source_dir), path)


def drop_and_append_results(spark, source_dir):
    """Results loaded by dropping each delivery's race partitions, then appending."""
    from pitwall.plans import alternatives

    path = run_folder(spark, "results-by-drop-append")
    return alternatives.drop_and_append_results(spark, feeds(spark, source_dir), path)


def rebuild_presentation_full(spark, source_dir):
    """Rebuild the reporting tables in one pass and count differences to the maintained ones."""
    from pitwall.plans import alternatives

    wh = warehouse(spark, source_dir)
    paths = alternatives.rebuild_presentation(wh, run_folder(spark, "rebuild"))
    return alternatives.compare_rebuild(wh, paths)


def register_raw_tables(spark, source_dir):
    """Register the eight feeds by name in the ``raw`` database and read them back."""
    from pitwall.plans import alternatives

    return alternatives.register_raw_tables(
        spark, feeds(spark, source_dir), "raw", f"{scratch_root(spark)}/pitwall-raw.db"
    )


# ---------------------------------------------------------------- streams


def ingest_new_deliveries_stream(spark, source_dir):
    """Load deliveries as their files arrive into a new warehouse, then run the stream
    again from its checkpoint (which finds nothing new); the log of applied deliveries."""
    from pitwall.streaming.deliveries import ingest_new_deliveries

    root = run_folder(spark, "delivery-stream")
    wh = Warehouse(spark, f"{root}/warehouse")
    src = feeds(spark, source_dir)
    ingest_new_deliveries(spark, src, wh, f"{root}/checkpoint")
    return ingest_new_deliveries(spark, src, wh, f"{root}/checkpoint")


def streaming_driver_standings(spark, source_dir):
    """Live season points and wins per driver over the results stream."""
    from pitwall.streaming.live import live_driver_standings

    root = run_folder(spark, "live-standings")
    src = feeds(spark, source_dir)
    return live_driver_standings(spark, src.stream("results"), src, f"{root}/tables", f"{root}/checkpoint")


def streaming_pit_stop_counts(spark, source_dir):
    """Live pit-stop counts per race and team over the pit-stop stream."""
    from pitwall.streaming.live import live_pit_stop_counts

    root = run_folder(spark, "live-stops")
    src = feeds(spark, source_dir)
    return live_pit_stop_counts(spark, src.stream("pit_stops"), src, f"{root}/tables", f"{root}/checkpoint")


def streaming_lap_leader(spark, source_dir):
    """Live leader of each race over the lap-time stream."""
    from pitwall.streaming.live import live_lap_leader

    root = run_folder(spark, "live-leader")
    src = feeds(spark, source_dir)
    return live_lap_leader(spark, src.stream("lap_times"), f"{root}/tables", f"{root}/checkpoint")


def streaming_race_board(spark, source_dir):
    """Live board of every race over the streams of laps, stops and results."""
    from pitwall.streaming.live import BOARD_ROWS, live_race_board

    root = run_folder(spark, "live-board")
    src = feeds(spark, source_dir)
    return live_race_board(spark, {name: src.stream(name) for name in BOARD_ROWS}, f"{root}/tables", f"{root}/checkpoint")


# ---------------------------------------------------------------- models


def predict_points_finish(spark, source_dir):
    """Probability of a points finish for each starter after 2018 (trained up to 2018)."""
    from pitwall.plans import models

    return models.predict_points_finish(feeds(spark, source_dir))


def predict_retirement(spark, source_dir):
    """Probability that each starter after 2018 is not classified."""
    from pitwall.plans import models

    return models.predict_retirement(feeds(spark, source_dir))


def team_strength_iterative(spark, source_dir):
    """Team-season and driver effects on finishing position, fitted alternately."""
    from pitwall.plans import models

    scratch_root(spark)
    return models.team_strength_iterative(spark, feeds(spark, source_dir))


def driver_rating_pairwise(spark, source_dir):
    """Bradley-Terry driver ratings from every pair of classified drivers in each race."""
    from pitwall.plans import models

    return models.driver_rating_pairwise(spark, feeds(spark, source_dir), run_folder(spark, "ratings"))
