"""Stints, rounds, versions and merged feeds on hand-checked rows; all of them are made up for the test."""

from feeds_builder import dimensions, write_feeds
from pitwall.plans.versions import write_history
from pitwall.sources.readers import FeedTables

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-18"


def _lap(race, driver, lap, ms, position="2"):
    return dict(raceId=race, driverId=driver, lap=lap, position=position, duration="x", milliseconds=ms, file_date=D1)


def _stop(race, driver, stop, lap, ms=20000):
    return dict(raceId=race, driverId=driver, stop=stop, lap=lap, time="14:00:00", duration="20", milliseconds=ms, file_date=D1)


def _feeds(spark, tmp_path, **rows):
    dims = dimensions(D1, [(1, "Town")], [(1, "Red"), (2, "Blue")], [(1, "Ann", "Ash", "A"), (2, "Bo", "Birch", "B")],
                      [(r, 2021, 1, "14:00:00") for r in (1, 2, 3)])
    return FeedTables(spark, write_feeds(spark, str(tmp_path / "feeds"), dims | rows))


def test_a_version_ends_when_its_id_is_missing(spark, tmp_path):
    rows = {}
    for d, teams in ((D1, [(1, "Red"), (2, "Blue"), (3, "Odd")]), (D2, [(1, "Red"), (None, "Lost"), (3, "Odd"), (3, "Even")]), (D3, [(1, "Crimson"), (2, "Blue"), (2, "Blue"), (3, "Odd")])):
        made = dimensions(d, [(1, "Town")], [(c or 0, n) for c, n in teams], [(1, "Ann", None, "A")], [(1, 2021, 1, "14:00:00")])
        for name, part in made.items():
            rows.setdefault(name, []).extend(part)
    rows["constructors"] = [r | {"constructorId": r["constructorId"] or None} for r in rows["constructors"]]
    found = write_history(FeedTables(spark, write_feeds(spark, str(tmp_path / "feeds"), rows)), str(tmp_path / "history"))
    teams = {tuple(r)[1:] for r in found.where("feed = 'constructors'").collect()}
    assert teams == {(1, D1, D3, "Red"), (1, D3, None, "Crimson"), (2, D1, D2, "Blue"), (2, D3, None, "Blue"), (3, D1, D2, "Odd"), (3, D3, None, "Odd")}
    assert [tuple(r)[1:] for r in found.where("feed = 'drivers'").collect()] == [(1, D1, None, None)]
    assert spark.read.parquet(str(tmp_path / "history/quarantine")).groupBy("reason").count().orderBy("reason").collect() == [("conflicting_key", 2), ("null_key", 1)]
