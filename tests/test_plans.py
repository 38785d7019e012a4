"""Physical plans: no Cartesian products or Python UDFs, and filters reach the scan."""

import os

import pytest

from pitwall import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
ANALYSES = ["driver_lap_pace", "leader_by_lap", "fastest_lap_per_race", "head_to_head_teammates",
            "pit_stop_summary_by_team", "season_calendar", "driver_career_summary", "orphan_results",
            "namesake_drivers", "approx_lap_time_quantiles", "lap_position_changes", "wins_by_circuit"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ANALYSES)
def test_no_cartesian_products_or_python_udfs(spark, sf, name):
    plan = plan_text(getattr(jobs, name)(spark, sf))
    assert not [op for op in FORBIDDEN if op in plan]


def test_latest_delivery_filter_is_pushed_to_the_scan(spark, sf):
    plan = plan_text(jobs.season_calendar(spark, sf))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = plan_text(jobs.constructor_reliability(spark, sf))
    races_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "year" in line]
    assert races_scan and all("url" not in line for line in races_scan)


@pytest.mark.parametrize("name", ["lap_position_changes", "driver_consistency"])
def test_laps_move_once_for_measures_by_race_and_driver(spark, sf, name):
    plan = plan_text(getattr(jobs, name)(spark, sf))
    assert plan.count("Exchange hashpartitioning") == 1
