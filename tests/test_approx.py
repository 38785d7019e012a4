"""Approximate jobs against exact answers computed independently in DuckDB at sf0.01."""

import os

import duckdb
import pytest

from pitwall import jobs

INGESTED_RESULTS = """
WITH dedup AS (
    SELECT * FROM read_parquet('{d}/results.parquet')
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), races AS (
    SELECT DISTINCT raceId, year AS race_year, circuitId FROM read_parquet('{d}/races.parquet')
    WHERE file_date = (SELECT max(file_date) FROM read_parquet('{d}/races.parquet'))
)"""

LAPS = """
, lap_rows AS (
    SELECT DISTINCT * FROM read_parquet('{d}/lap_times.parquet')
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
), lap_ok AS (
    SELECT * FROM lap_rows QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, lap) = 1
), laps AS (
    SELECT * FROM lap_ok QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
)"""


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_drivers_within_five_percent(spark, sf):
    exact = dict(duckdb.sql((INGESTED_RESULTS + """
        SELECT race_year, count(DISTINCT driverId) FROM ingested JOIN races USING (raceId)
        WHERE driverId IS NOT NULL GROUP BY race_year""").format(d=sf)).fetchall())
    got = {r.race_year: r.drivers for r in jobs.approx_distinct_drivers_per_season(spark, sf).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_heavy_hitters_meet_their_bounds(spark, sf):
    counts = dict(duckdb.sql(f"""SELECT driverId, count(*) FROM read_parquet('{sf}/lap_times.parquet')
                                 WHERE driverId IS NOT NULL GROUP BY driverId""").fetchall())
    total = sum(counts.values())
    got = {r.driverId: r.lap_rows for r in jobs.approx_heavy_hitter_drivers(spark, sf).collect()}
    assert {d for d, n in counts.items() if n >= 0.005 * total} <= set(got)
    assert all(counts[d] >= 0.004 * total for d in got)
    assert all(abs(got[d] - counts[d]) <= 0.001 * total for d in got)


def test_lap_quantiles_within_one_percent_of_rank(spark, sf):
    laps = duckdb.sql((INGESTED_RESULTS + LAPS + """
        SELECT circuitId, race_year, list_sort(list(milliseconds)) AS ms
        FROM laps JOIN races USING (raceId) WHERE milliseconds IS NOT NULL
        GROUP BY circuitId, race_year""").format(d=sf)).fetchall()
    exact = {(c, y): ms for c, y, ms in laps}
    got = jobs.approx_lap_time_quantiles(spark, sf).collect()
    assert {(r.circuitId, r.race_year) for r in got} == set(exact)
    for r in got:
        ms = exact[(r.circuitId, r.race_year)]
        assert r.laps == len(ms)
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            lo = sum(1 for v in ms if v < value)
            hi = sum(1 for v in ms if v <= value)
            target = q * len(ms)
            slack = 0.01 * len(ms) + 1
            assert lo - slack <= target <= hi + slack
