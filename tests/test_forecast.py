"""Undercuts, forecasts, features before a race and fates of results on hand-checked rows, all made up for the test."""

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd

from feeds_builder import dimensions, result, write_feeds
from pitwall.plans.forecast import _champions, prerace_features, season_forecast
from pitwall.plans.quality import trace_results
from pitwall.plans.strategy import undercut_outcomes
from pitwall.sources.readers import FeedTables

D1, D2 = "2021-03-21", "2021-03-28"
DRIVERS = [(1, "Ann", "Ash", "A"), (2, "Bo", "Birch", "B"), (3, "Cy", "Cedar", "C"), (4, "Di", None, "D"), (5, "Ann", "Ash", "E")]


def _dims(date, races, drivers=DRIVERS):
    return dimensions(date, [(1, "Town"), (2, "Bay")], [(1, "Red"), (2, "Blue")], drivers, races)


def _feeds(spark, tmp_path, rows):
    return FeedTables(spark, write_feeds(spark, str(tmp_path / "feeds"), rows))


def test_undercuts(spark, tmp_path):
    # race 1: car 2 stops on lap 3, car 1 ahead of it on lap 5, and their places swap; car 3 follows without a stop
    places = {1: "111122222", 2: "222211111", 3: "333333333"}
    lap = lambda race, car, n, ms, place: dict(raceId=race, driverId=car, lap=n, position=place, milliseconds=ms, file_date=D1)
    laps = [lap(1, car, n + 1, 90000 + 1000 * car + n, x) for car, row in places.items() for n, x in enumerate(row)]
    # race 2: the same, but the rival's lap 6 is missing; race 3: two cars share the place ahead; race 4: the driver stops again too early
    laps += [lap(2, car, n, 90000, str(car)) for car in (1, 2) for n in range(1, 8) if (car, n) != (1, 6)]
    laps += [lap(3, car, n, 90000, str(max(car, 2) - 1)) for car in (1, 2, 3) for n in range(1, 8)]
    laps += [lap(4, car, n, 90000, str(car)) for car in (1, 2) for n in range(1, 8)]
    stop = lambda race, car, number, n: dict(raceId=race, driverId=car, stop=number, lap=n, milliseconds=20000, file_date=D1)
    stops = [stop(r, car, "1", n) for r, ahead, behind in ((1, 1, 2), (2, 1, 2), (3, 1, 3), (4, 1, 2)) for car, n in ((ahead, 5), (behind, 3))]
    stops += [stop(4, 2, "2", 5), stop(1, 3, "1", None)]
    got = {tuple(r) for r in undercut_outcomes(_feeds(spark, tmp_path, _dims(D1, []) | {"lap_times": laps, "pit_stops": stops})).collect()}
    assert got == {(1, 2, 3, 1, 5, True, -4000), (2, 2, 3, 1, 5, None, None)}


def test_chances_against_all_endings(spark, tmp_path):
    points = {1: {1: 25, 2: 18}, 2: {1: 0, 2: 18, 3: 25}, 3: {1: 18, 3: 25}}
    wins = {(r, d): int(p == 25) for r, row in points.items() for d, p in row.items()}
    rows = [result(D1, 10 * r + d, r, d, 1, 1 if p == 25 else 5, p) for r, row in points.items() for d, p in row.items()]
    # season 2020 is over; in season 2019 one driver scored most in every race
    rows += [result(D1, 90, 9, 1, 1, 1, 25), result(D1, 91, 8, 3, 1, 1, 25), result(D1, 92, 8, 2, 1, 2, 18)]
    races = [(r, 2021, 1, "14:00:00") for r in range(1, 7)] + [(9, 2020, 1, "14:00:00"), (8, 2019, 1, "14:00:00"), (7, 2019, 1, "14:00:00")]
    got = {(r.race_year, r.driverId): tuple(r)[2:] for r in season_forecast(_feeds(spark, tmp_path, _dims(D1, races) | {"results": rows})).collect()}
    titles = dict.fromkeys((1, 2, 3), 0)
    for ending in product(points, repeat=3):
        total = {d: (sum(points[r].get(d, 0) for r in (*points, *ending)), sum(wins.get((r, d), 0) for r in (*points, *ending))) for d in titles}
        for d in titles:
            titles[d] += total[d] == max(total.values())
    assert set(got) == {(2021, 1), (2021, 2), (2021, 3), (2019, 2), (2019, 3)}
    for d, n in titles.items():
        sofar = sum(row.get(d, 0) for row in points.values())
        assert got[2021, d][:2] == (sofar, 3) and abs(got[2021, d][2] - 2 * sofar) < 1e-9
        assert abs(got[2021, d][3] - n / 27) < 0.02
    assert got[2019, 3] == (25.0, 1, 50.0, 1.0) and got[2019, 2] == (18.0, 1, 36.0, 0.0)


def test_features_know_earlier_days_only(spark, tmp_path):
    dims = _dims(D1, [(1, 2020, 1, "x"), (2, 2021, 1, "x"), (3, 2021, 1, "x"), (4, 2021, 2, "x"), (5, 2021, 1, "x")])
    days = {1: dt.date(2020, 5, 1), 2: dt.date(2021, 5, 1), 3: dt.date(2021, 5, 9), 4: dt.date(2021, 5, 9), 5: None}
    dims["races"] = [r | {"date": days[r["raceId"]]} for r in dims["races"]]
    rows = [result(D1, 1, 1, 1, 1, 4, 12), result(D1, 2, 2, 1, 1, None, 0), result(D1, 3, 2, 2, 1, 1, 25), result(D1, 4, 3, 1, 1, 2, 18),
            result(D1, 5, 4, 1, 2, 1, 25), result(D1, 6, 5, 1, 1, 1, 25), result(D1, 7, 99, 1, 1, 1, 25)]
    got = {(r.raceId, r.driverId): tuple(r)[6:] for r in prerace_features(_feeds(spark, tmp_path, dims | {"results": rows})).collect()}
    assert got == {
        (1, 1): (0, None, 0.0, 0.0, None, None), (2, 1): (1, 0.0, 0.0, 0.0, 4.0, 365), (2, 2): (0, None, 0.0, 0.0, None, None),
        (3, 1): (2, 0.5, 0.0, 25.0, 4.0, 8), (4, 1): (2, 0.5, 0.0, 0.0, None, 8)}


def test_every_result_has_one_fate(spark, tmp_path):
    races = [(1, 2021, 1, "14:00:00"), (2, 2021, 9, "14:00:00"), (3, 2021, 2, "14:00:00")]
    first, second = _dims(D1, races), _dims(D2, races)
    rows = {name: first[name] + second[name] for name in first}
    rows["results"] = [
        result(D1, 1, 1, 2, 1, 1, 25), result(D1, 2, 1, 2, 1, 2, 18), result(D1, 3, 1, 3, 2, 3, 15), result(D1, 4, 2, 2, 1, 1, 25), result(D1, 5, 1, 9, 1, 4, 12),
        result(D1, 6, 1, 4, 1, 5, 10), result(D1, 7, 1, 1, 1, 6, 8), result(D1, 8, 1, 5, 1, 7, 6), result(D2, 1, 1, 2, 1, 2, 18), result(D2, 9, 3, 2, 1, 1, 25)]
    rows["results"].append(dict(rows["results"][0]))
    got = sorted((r.file_date, r.resultId, r.fate, r.replaced_by) for r in trace_results(_feeds(spark, tmp_path, rows)).collect())
    assert got == [
        (D1, 1, "replaced", D2), (D1, 2, "duplicate", None), (D1, 3, "current", None), (D1, 4, "unknown", None), (D1, 5, "unknown", None),
        (D1, 6, "quarantined", None), (D1, 7, "quarantined", None), (D1, 8, "quarantined", None), (D2, 1, "current", None), (D2, 9, "current", None)]


def test_endings_are_added_up_by_how_often_a_race_is_drawn():
    drawn = pd.DataFrame({"season": 2021, "numbers": [np.array([0] * 5000), np.array([1] * 4999 + [0]), np.array([1, 0] * 2500)]})
    # driver 1 leads and wins race 0; driver 2 wins race 1; driver 3 has as many points as driver 1 but fewer wins
    known = pd.DataFrame([(None, 1, 10.0, 1), (None, 2, 9.0, 1), (None, 3, 10.0, 0), (0, 1, 5.0, 1), (0, 3, 5.0, 0), (1, 2, 5.0, 1)],
                         columns=["number", "driverId", "points", "wins"])
    won = _champions(drawn, known)
    assert list(won.itertuples(index=False, name=None)) == [(2021, 1, 2), (2021, 2, 1)]
