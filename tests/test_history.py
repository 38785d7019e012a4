"""Deliveries added, changed, removed and withdrawn against a replay from nothing.

All names and results are made up for the test."""

import pytest
from pyspark.sql import functions as F

from feeds_builder import dimensions, result, write_feeds
from pitwall import jobs
from pitwall.operators import tables as store
from pitwall.plans import history, presentation
from pitwall.plans.layout import APPLIED, Warehouse
from pitwall.plans.pipeline import STORED_TABLES, replay_all_deliveries
from pitwall.sources.readers import FeedTables

DATES = ["2021-03-21", "2021-03-28", "2021-04-18", "2021-05-02"]
DRIVERS = [(1, "Ann", "Ash", "A"), (2, "Bo", "Birch", "B"), (3, "Cy", "Cedar", "C")]


def _rows(dates=DATES, town="Town"):
    """Four deliveries: history, a correction with a new race far away in the ids, a late result, a renamed driver."""
    rows = {}
    for d in dates:
        drivers = [*DRIVERS[:2], (3, "Cy", "Cedarwood", "C")] if d == DATES[3] else DRIVERS
        for name, part in dimensions(d, [(1, town if d == DATES[2] else "Town")], [(1, "Red"), (2, "Blue")], drivers,
                                     [(10, 2020, 1, "14:00:00"), (11, 2021, 1, "14:00:00"), (950, 2021, 1, "15:00:00")]).items():
            rows.setdefault(name, []).extend(part)
    results = [result(DATES[0], 1, 10, 1, 1, 1, 25), result(DATES[0], 2, 10, 2, 2, 2, 18), result(DATES[0], 3, 11, 1, 1, 1, 25),
               result(DATES[1], 2, 10, 2, 2, 11, 0), result(DATES[1], 4, 950, 2, 2, 1, 25), result(DATES[1], 5, 950, 1, 1, 2, 18),
               result(DATES[2], 6, 10, 3, 1, 3, 15), result(DATES[3], 7, 11, 3, 2, 2, 18), result(DATES[3], 5, 950, 1, 1, 3, 15)]
    rows["results"] = [r for r in results if r["file_date"] in dates]
    rows["pit_stops"] = [dict(raceId=950, driverId=n, stop=s, lap=3, time="14:00:00", duration="20.1", milliseconds=20100 + i, file_date=d)
                         for i, (d, n, s) in enumerate([(DATES[1], 1, "1"), (DATES[1], None, "1"), (DATES[2], 1, "1"), (DATES[2], 2, "1")]) if d in dates]
    return rows


@pytest.fixture
def source(spark, tmp_path):
    """Writes the feeds of some deliveries and returns them."""
    made = iter(range(100))
    return lambda **changes: FeedTables(spark, write_feeds(spark, str(tmp_path / f"feeds{next(made)}"), _rows(**changes)))


def _contents(wh):
    """All tables as sorted rows without load times."""
    out = {name: sorted(map(repr, wh.read(name).drop(*history.AUDIT).collect())) for name in STORED_TABLES}
    return out | {"quarantine": sorted(map(repr, wh.read_quarantine().collect()))}


def test_new_changed_and_vanished_deliveries(spark, source, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "kept"))
    assert history.catch_up(source(dates=DATES[:3], town=""), wh) == [(d, "new", True) for d in DATES[:3]]
    now = source()
    assert history.catch_up(now, wh) == [(DATES[0], "same", False), (DATES[1], "same", False), (DATES[2], "changed", True), (DATES[3], "new", True)]
    fresh = Warehouse(spark, str(tmp_path / "fresh"))
    history.catch_up(now, fresh)
    assert _contents(wh) == _contents(fresh)
    assert history.catch_up(now, wh) == [(d, "same", False) for d in DATES]

    rows = history.standings_history(wh).collect()
    last = {(r.race_year, r.name, r.driver_nationality, r.total_points, r.wins, r.rank) for r in rows if r.standings == "drivers" and r.file_date == DATES[3]}
    assert last == {tuple(r) for r in wh.read("drivers_standings").collect()}
    ann = {r.file_date: (r.total_points, r.rank, r.previous_rank) for r in rows if r.name == "Ann Ash" and r.race_year == 2021}
    assert ann == {DATES[0]: (25.0, 1, None), DATES[1]: (43.0, 1, 1), DATES[2]: (43.0, 1, 1), DATES[3]: (40.0, 1, 1)}
    untouched = [(r.file_date, r.previous_rank) for r in rows if r.name == "Red" and r.race_year == 2020]
    assert sorted(untouched) == [(DATES[0], None), *((d, 1) for d in DATES[1:])]

    fewer = source(dates=[DATES[0], DATES[2]])
    assert history.catch_up(fewer, wh) == [(DATES[0], "same", False), (DATES[1], "vanished", False), (DATES[2], "same", True), (DATES[3], "vanished", False)]
    small = Warehouse(spark, str(tmp_path / "small"))
    history.catch_up(fewer, small)
    assert _contents(wh) == _contents(small)


def test_due_deliveries_write_stops_once(spark, source, tmp_path, monkeypatch):
    feeds, written = source(), []
    write, refresh = store.overwrite_partitions, presentation.refresh_presentation
    monkeypatch.setattr(store, "overwrite_partitions", lambda df, path, spec, **how: (written.append(spec.name), write(df, path, spec, **how)))
    counts = lambda wh: sorted(tuple(r)[:3] for r in store.read_table(spark, wh.applied_path, APPLIED).collect())
    one_by_one, together = Warehouse(spark, str(tmp_path / "single")), Warehouse(spark, str(tmp_path / "together"))
    replay_all_deliveries(spark, feeds, one_by_one)
    written.clear()

    def cut_off(wh, file_date, now=None):
        if file_date == DATES[2]:
            raise RuntimeError("cut off")
        return refresh(wh, file_date, now)

    monkeypatch.setattr(presentation, "refresh_presentation", cut_off)
    with pytest.raises(RuntimeError, match="cut off"):
        history.catch_up(feeds, together)
    assert written.count("pitstops") == 1
    monkeypatch.setattr(presentation, "refresh_presentation", refresh)
    assert [applied for _, _, applied in history.catch_up(feeds, together)] == [False, False, True, True]
    assert _contents(together) == _contents(one_by_one) and counts(together) == counts(one_by_one)


def test_due_deliveries_write_every_table_once(spark, source, tmp_path, monkeypatch):
    written, refresh, overwrite = [], store.refresh, store.overwrite_partitions
    monkeypatch.setattr(store, "refresh", lambda df, path, spec: (written.append(spec.name), refresh(df, path, spec)))
    monkeypatch.setattr(store, "overwrite_partitions", lambda df, path, spec, **how: (written.append(spec.name), overwrite(df, path, spec, **how)))
    wh = Warehouse(spark, str(tmp_path / "tables"))
    history.catch_up(source(dates=DATES[:3]), wh)
    empty = {"laptimes", "qualifying"}
    assert {name: written.count(name) for name in STORED_TABLES} == {name: int(name not in empty) for name in STORED_TABLES}
    assert wh.read("race_results").count() == 6


def test_withdrawn_delivery(spark, source, tmp_path):
    feeds, wh = source(), Warehouse(spark, str(tmp_path / "whole"))
    history.catch_up(feeds, wh)
    whole = _contents(wh)
    without = history.branch(wh, str(tmp_path / "without"))
    assert all(r[3:] == (0, 0) for r in history.difference(wh, without).collect())
    history.withdraw(feeds, without, DATES[1])
    expected = Warehouse(spark, str(tmp_path / "expected"))
    history.catch_up(source(dates=[d for d in DATES if d != DATES[1]]), expected)
    assert _contents(without) == _contents(expected)
    found = history.difference(wh, without).collect()
    assert len(found) == 12 and all(r.rows_before - r.rows_removed + r.rows_restored == r.rows_after for r in found)
    with pytest.raises(history.UnknownDelivery):
        history.withdraw(feeds, without, DATES[1])
    assert _contents(wh) == whole


def test_jobs_apply_only_what_is_new(spark, tmp_path):
    folder = write_feeds(spark, str(tmp_path / "feeds"), _rows(dates=DATES[:2]))
    wh = jobs.warehouse(spark, folder)
    began = {d: e["undo_path"] for d, e in wh.deliveries().items()}
    write_feeds(spark, folder, _rows(dates=DATES[:3]))
    spark.catalog.clearCache()
    later = jobs.warehouse(spark, folder).deliveries()
    assert {d: later[d]["undo_path"] for d in began} == began and later[DATES[2]]["state"] == "applied"
    assert jobs.race_results(spark, folder).where(F.col("file_date") == DATES[2]).count() == 1
    rows = {r.table_name: r for r in jobs.withdraw_delivery(spark, folder).collect()}
    assert rows["results"].rows_removed == 1 and rows["results"].rows_restored == 0
    # a corrected stop counts as removed and as restored, a new one as removed
    assert (rows["pitstops"].rows_removed, rows["pitstops"].rows_restored) == (2, 1)
    with pytest.raises(history.UnknownDelivery):
        jobs.withdraw_delivery(spark, folder, "1999-01-01")
