"""Two deliveries with hand-checked outcomes: ties, orphans, corrections, truncation.

All names and values are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from feeds_builder import dimensions, result, write_feeds
from pitwall.plans.layout import Warehouse
from pitwall.plans.pipeline import IncompleteDelivery, ingest_delivery, process_delivery, replay_all_deliveries
from pitwall.sources.readers import FeedTables

D1, D2 = "2021-03-21", "2021-03-28"


def _dims(d):
    return dimensions(
        d,
        circuits=[(1, "Town")],
        constructors=[(1, "Red"), (2, "Blue")],
        drivers=[(1, "Ann", "Ash", "A"), (2, "Bo", "Birch", "B"), (3, "Cy", "Cedar", "C"),
                 (4, "Di", "Dale", "D")],
        races=[(10, 2020, 1, "\\N"), (11, 2021, 1, "14:00:00"), (12, 2021, 1, "14:00:00"),
               (13, 2020, 99, "14:00:00")],
    )


RESULTS = [
    result(D1, 1, 10, 1, 1, 1, 25),
    result(D1, 2, 10, 2, 2, 2, 18),
    result(D1, 3, 10, 2, 2, 5, 10),  # same race and driver, higher id: dropped
    result(D1, 4, 10, 3, 1, None, 0),
    result(D1, 5, 11, 1, 1, 1, 12.5),
    result(D1, 6, 11, 2, 2, 2, 9),
    result(D1, 7, 11, 3, 1, 10, 0.5),
    result(D1, 8, 13, 4, 2, 1, 25),  # unknown circuit
    result(D1, 9, 11, 99, 1, 3, 7.5),  # unknown driver
    result(D1, 10, 10, 4, 2, 11, 0),
    result(D2, 6, 11, 2, 2, 4, 6),  # correction
    result(D2, 7, 11, 3, 1, 11, 0),  # demoted below tenth: its old score stays
    result(D2, 11, 12, 2, 2, 2, 6.5),
    result(D2, 12, 12, 4, 2, None, 0),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    d1, d2 = _dims(D1), _dims(D2)
    rows = {k: d1[k] + d2[k] for k in d1}
    rows["results"] = RESULTS
    src = FeedTables(spark, write_feeds(spark, str(root / "feeds"), rows))
    wh = Warehouse(spark, str(root / "warehouse"))
    first = replay_all_deliveries(spark, src, wh, up_to=D1).collect()
    files_2020 = sorted(os.listdir(root / "warehouse" / "presentation" / "drivers_standings" / "race_year=2020"))
    log = replay_all_deliveries(spark, src, wh)
    return {"src": src, "wh": wh, "first": first, "log": log, "files_2020": files_2020, "root": root}


def _counts(rows, file_date):
    return {r["table_name"]: r["row_count"] for r in rows if r["file_date"] == file_date}


def test_row_counts_after_each_delivery(golden):
    log = golden["log"].collect()
    assert _counts(log, D1)["results"] == 9
    assert _counts(log, D1)["race_results"] == 7
    assert _counts(log, D2)["results"] == 11
    assert _counts(log, D2)["race_results"] == 9


def test_driver_standings(golden):
    rows = {(r.race_year, r.driver_name): (r.total_points, r.wins, r.rank)
            for r in golden["wh"].read("drivers_standings").collect()}
    assert rows == {
        (2020, "Ann Ash"): (25.0, 1, 1), (2020, "Bo Birch"): (18.0, 0, 2),
        (2020, "Cy Cedar"): (0.0, 0, 3), (2020, "Di Dale"): (0.0, 0, 3),
        (2021, "Ann Ash"): (12.5, 1, 1), (2021, "Bo Birch"): (12.5, 0, 2),
        (2021, "Cy Cedar"): (0.0, 0, 3), (2021, "Di Dale"): (0.0, 0, 3),
    }


def test_untouched_season_keeps_its_files(golden):
    after = sorted(os.listdir(golden["root"] / "warehouse" / "presentation" / "drivers_standings"
                              / "race_year=2020"))
    assert after == golden["files_2020"]


def test_constructor_standings(golden):
    rows = {(r.race_year, r.team): (r.total_points, r.wins, r.rank)
            for r in golden["wh"].read("constructors_standing").collect()}
    assert rows == {
        (2020, "Red"): (25.0, 1, 1), (2020, "Blue"): (18.0, 0, 2),
        (2021, "Red"): (12.5, 1, 1), (2021, "Blue"): (12.5, 0, 2),
    }


def test_calculated_race_results(golden):
    df = golden["wh"].read("calculated_race_results")
    rows = {(r.race_id, r.driver_id, r.position, r.points, r.calculated_points) for r in df.collect()}
    assert rows == {(10, 1, 1, 25, 10), (10, 2, 2, 18, 9), (11, 1, 1, 12, 10), (11, 2, 4, 6, 7),
                    (11, 3, 10, 0, 1), (12, 2, 2, 6, 9), (13, 4, 1, 25, 10)}
    updated = {(r.race_id, r.driver_id) for r in df.where(F.col("updated_date").isNotNull()).collect()}
    assert updated == {(11, 2)}
    assert df.where(F.col("created_date").isNull()).count() == 0


def test_race_start_is_null_for_placeholder_time(golden):
    races = {r.race_id: r.race_timestamp for r in golden["wh"].read("races").collect()}
    assert races[10] is None
    assert races[11] is not None and races[11].hour == 14


def test_replay_resumes_without_reapplying(golden, spark):
    before = golden["wh"].read("results").select("ingestion_date").distinct().collect()
    again = replay_all_deliveries(spark, golden["src"], golden["wh"]).count()
    after = golden["wh"].read("results").select("ingestion_date").distinct().collect()
    assert again == 2 * 12
    assert sorted(before) == sorted(after)


def test_unknown_delivery_changes_nothing(golden, spark):
    counts = {x: golden["wh"].read(x).count() for x in ("circuits", "races", "drivers", "constructors")}
    with pytest.raises(IncompleteDelivery):
        ingest_delivery(spark, golden["src"], golden["wh"], "2021-05-05")
    assert counts == {x: golden["wh"].read(x).count() for x in counts}


def test_reapplied_delivery_is_logged_once(golden, spark):
    process_delivery(spark, golden["src"], golden["wh"], D2)
    assert replay_all_deliveries(spark, golden["src"], golden["wh"]).count() == 2 * 12
