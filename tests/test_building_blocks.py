"""Single steps through their registered functions, on two deliveries with hand-checked outcomes.

All names and results are made up for the test."""

import datetime as dt

import pytest

from feeds_builder import dimensions, result, write_feeds
from pitwall import building_blocks as steps
from pitwall import jobs
from pitwall.plans.ingest import DEFAULT_DATA_SOURCE

D1, D2 = "2021-03-21", "2021-03-28"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = {}
    for d, town in ((D1, "Town"), (D2, "City")):
        part = dimensions(d, [(1, town), (2, "Shore")], [(1, "Red"), (2, "Blue")], [(1, "Ann", "Ash", "A"), (2, "Bo", "Birch", "B")],
                          [(10, 2020, 1, "14:00:00"), (11, 2021, 2, "15:30:00"), *([(12, 2021, 99, "\\N")] if d == D1 else [])])
        for name, made in part.items():
            rows.setdefault(name, []).extend(made)
    rows["results"] = [result(D1, 1, 10, 1, 1, 1, 25), result(D1, 2, 10, 2, 2, 2, 18), result(D2, 2, 10, 2, 2, 3, 15.5), result(D2, 3, 11, 1, 1, 1, 25)]
    return write_feeds(spark, str(tmp_path_factory.mktemp("steps") / "feeds"), rows)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_tables_by_name_and_layer(spark, folder):
    assert _rows(steps.scan_table_name(spark, folder), "result_id", "position") == [(1, 1), (2, 3), (3, 1)]
    layers = {(r.database, r.table_name): r["rows"] for r in steps.layer_database(spark, folder).collect()}
    assert len(layers) == 12 and layers["processed", "results"] == 3 and layers["presentation", "constructors_standing"] == 3
    assert _rows(steps.create_typed_table(spark, folder), "driver_id", "race_id", "points") == [(1, 10, 25), (1, 11, 25), (2, 10, 15)]
    assert _rows(steps.temp_view(spark, folder), "driver_name", "total_races", "total_points") == [("Ann Ash", 2, 20), ("Bo Birch", 1, 8)]


def test_refreshes_leave_the_last_delivery(spark, folder):
    assert _rows(steps.write_full_refresh(spark, folder), "circuit_id", "location", "file_date") == [(1, "City", D2), (2, "Shore", D2)]
    assert _rows(steps.write_partitioned_refresh(spark, folder), "race_id", "race_year") == [(10, 2020), (11, 2021)]


def test_selected_columns_are_updated(spark, folder):
    found = steps.upsert_selected_columns(spark, folder)
    assert _rows(found, "driver_id", "race_id", "position", "points", "calculated_points") == [(1, 10, 1, 25, 10), (1, 11, 1, 25, 10), (2, 10, 3, 15, 8)]
    assert {(r.driver_id, r.race_id) for r in found.where("updated_date is not null").collect()} == {(2, 10)}
    columns = [c for c in found.columns if not c.endswith("_date")]
    assert _rows(found, *columns) == _rows(jobs.calculated_race_results(spark, folder), *columns)


def test_second_definition_replaces_the_first(spark, folder):
    found = steps.recreate_external_table(spark, folder)
    assert len(found.columns) == 10 and _rows(found, "circuitId", "location") == [(1, "City"), (1, "Town"), (2, "Shore"), (2, "Shore")]


def test_projections(spark, folder):
    assert steps.drop_columns(spark, folder).columns == ["constructorId", "constructorRef", "name", "nationality", "file_date"]
    assert _rows(steps.stamp_lineage(spark, folder), "file_date", "data_source") == [(d, DEFAULT_DATA_SOURCE) for d in (D1, D1, D2, D2)]
    stamped = [r.ingestion_date for r in steps.stamp_ingestion_time(spark, folder).collect()]
    assert len(set(stamped)) == 1 and abs(dt.datetime.now() - stamped[0]) < dt.timedelta(days=1)
    last = steps.partition_column_last(spark, folder)
    assert last.columns[-1] == "race_year" and _rows(last, "race_id", "race_year") == [(10, 2020), (11, 2021)]
    assert _rows(steps.join_race_circuit(spark, folder), "race_id", "race_name", "location") == [(10, "Race 10", "City"), (11, "Race 11", "Shore")]


def test_processed_dimensions(spark, folder):
    circuits = jobs.ingest_circuits(spark, folder).where("circuit_id = 1").first()
    assert tuple(circuits)[:10] == (1, "c1", "Circuit 1", "City", "Nowhere", 1.0, 2.0, 3, DEFAULT_DATA_SOURCE, D2)
    teams = jobs.ingest_constructors(spark, folder)
    assert _rows(teams, "constructor_id", "constructor_ref", "name", "nationality", "file_date") == [(1, "red", "Red", "X", D2), (2, "blue", "Blue", "X", D2)]
