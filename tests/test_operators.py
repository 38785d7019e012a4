"""Unit tests of the operators on small rows built here (all values made up)."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feeds_builder import dimensions, result, write_feeds
from pitwall.functions import columns as C
from pitwall.operators import tables as store
from pitwall.operators.keys import classify_keys, keep_lowest
from pitwall.operators.merge import merge_selected, upsert_rows
from pitwall.operators.tables import TableSpec
from pitwall.plans.layout import Warehouse, _schema
from pitwall.plans.pipeline import IncompleteDelivery, apply_delivery, check_complete
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryFolders, FeedTables


def test_classify_keys_labels_nulls_conflicts_and_repeats(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, "x"), (1, 2, "y"), (None, 3, "n"), (2, 2, None), (2, 2, None)]
    df = spark.createDataFrame(rows, "k1 long, k2 long, v string")
    out = sorted((tuple(r) for r in classify_keys(df, ["k1", "k2"], "why").collect()), key=repr)
    assert out == sorted([(1, 1, "a", None), (1, 2, "x", "conflicting_key"), (1, 2, "y", "conflicting_key"),
                          (None, 3, "n", "null_key"), (2, 2, None, None)], key=repr)


def test_keep_lowest_groups_nulls_together(spark):
    df = spark.createDataFrame([(10, None, 1), (11, None, 1), (5, 7, 1), (3, 7, 1)], "id long, race long, d long")
    assert sorted(r.id for r in keep_lowest(df, ["race", "d"], "id").collect()) == [3, 10]


def test_upsert_replaces_matched_keeps_others_and_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "null-old")], "k long, v string")
    source = spark.createDataFrame([(1, "new"), (3, "insert"), (None, "null-new")], "k long, v string")
    got = sorted((r.k or 0, r.v) for r in upsert_rows(target, source, ["k"]).collect())
    assert got == [(0, "null-new"), (1, "new"), (2, "keep"), (3, "insert")]


def test_merge_selected_updates_only_listed_columns_and_null_overwrites(spark):
    schema = "k long, a string, b string, created_date timestamp, updated_date timestamp"
    t0 = dt.datetime(2020, 1, 1)
    target = spark.createDataFrame([(1, "a1", "b1", t0, None), (2, "a2", "b2", t0, None)], schema)
    source = spark.createDataFrame([(1, None, "new-b"), (3, "a3", "b3")], "k long, a string, b string")
    now = F.lit(dt.datetime(2021, 1, 1)).cast("timestamp")
    got = {r.k: r for r in merge_selected(target, source, ["k"], ["a"], now).collect()}
    assert got[1].a is None and got[1].b == "b1"  # listed column takes the source NULL, others stay
    assert got[1].created_date == t0 and got[1].updated_date == dt.datetime(2021, 1, 1)
    assert got[2].updated_date is None
    assert got[3].created_date == dt.datetime(2021, 1, 1) and got[3].updated_date is None and got[3].b == "b3"


def test_race_start_rejects_invalid_times_and_reads_utc(spark):
    rows = [(dt.date(2021, 5, 1), t) for t in ["14:00:00", "\\N", "", "TBC", "14:00", "25:00:00", None]]
    rows.append((None, "14:00:00"))
    df = spark.createDataFrame(rows, "date date, time string")
    got = [r[0] for r in df.select(F.unix_timestamp(C.race_start("date", "time"))).collect()]
    assert got[0] == int(dt.datetime(2021, 5, 1, 14, tzinfo=dt.timezone.utc).timestamp())
    assert got[1:] == [None] * 7


def test_full_name_is_null_when_a_part_is_missing(spark):
    schema = T.StructType([T.StructField("name", FEEDS["drivers"].raw_schema["name"].dataType)])
    df = spark.createDataFrame([({"forename": " Ann", "surname": "Ash"},), ({"forename": "Bo", "surname": None},),
                                (None,)], schema)
    assert [r[0] for r in df.select(C.full_name()).collect()] == [" Ann Ash", None, None]


def test_integer_text(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("R",), ("",), (None,), ("1.5",)], "p string")
    assert [r[0] for r in df.select(C.integer_text("p")).collect()] == [12, -3, None, None, None, None]


def test_partition_overwrite_keeps_other_partitions(spark, tmp_path):
    spec = TableSpec("t", _schema("k bigint, v string"), keys=("k",), bucket_of="k", bucket_width=10)
    path = str(tmp_path / "t")
    store.upsert(spark, spark.createDataFrame([(1, "a"), (15, "b")], "k long, v string"), path, spec)
    untouched = sorted(os.listdir(tmp_path / "t" / "race_bucket=1"))
    store.upsert(spark, spark.createDataFrame([(2, "c"), (1, "a2")], "k long, v string"), path, spec)
    assert sorted(os.listdir(tmp_path / "t" / "race_bucket=1")) == untouched
    got = sorted(tuple(r) for r in store.read_table(spark, path, spec).collect())
    assert got == [(1, "a2"), (2, "c"), (15, "b")]


def test_raw_readers_keep_placeholders_and_survive_broken_lines(spark, tmp_path):
    folder = tmp_path / "2021-03-21"
    folder.mkdir()
    # made-up raw lines: a placeholder number, a placeholder string and one broken JSON line
    (folder / "races.csv").write_text(
        "raceId,year,round,circuitId,name,date,time,url\n1,\\N,1,1,Race,2021-05-01,\\N,u\n")
    (folder / "constructors.json").write_text('{"constructorId": 1, "name": "Red"}\n{"constructorId": \n')
    raw = DeliveryFolders(spark, str(tmp_path))
    race = raw.delivery("races", "2021-03-21").first()
    assert race.year is None and race.time == "\\N"
    teams = raw.delivery("constructors", "2021-03-21").collect()
    assert len(teams) == 2 and any(r.constructorId is None and r.name is None for r in teams)


def _one_delivery(d, rows):
    dims = dimensions(d, circuits=[(1, "Town")], constructors=[(1, "Red")],
                      drivers=[(1, "Ann", "Ash", "A"), (2, "Bo", "Birch", "B")],
                      races=[(10, 2021, 1, "14:00:00")])
    return dims, rows


def test_empty_repeated_and_older_deliveries(spark, tmp_path):
    d1, d2, d3 = "2021-03-21", "2021-03-28", "2021-04-04"
    feeds = {}
    for d, rows in [(d1, [result(d1, 1, 10, 1, 1, 1, 25)]), (d2, []), (d3, [result(d3, 1, 10, 1, 1, 2, 18)])]:
        dims, facts = _one_delivery(d, rows)
        for k, v in dims.items():
            feeds.setdefault(k, []).extend(v)
        feeds.setdefault("results", []).extend(facts)
    src = FeedTables(spark, write_feeds(spark, str(tmp_path / "feeds"), feeds))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    apply_delivery(src, wh, d1)
    before = [tuple(r) for r in wh.read("results").drop("ingestion_date").collect()]
    apply_delivery(src, wh, d2)  # no facts: fact tables unchanged
    assert [tuple(r) for r in wh.read("results").drop("ingestion_date").collect()] == before
    apply_delivery(src, wh, d1)  # the same delivery again: only load times change
    assert [tuple(r) for r in wh.read("results").drop("ingestion_date").collect()] == before
    apply_delivery(src, wh, d3)
    apply_delivery(src, wh, d1)  # an older delivery applied last wins
    assert [(r.position, r.file_date) for r in wh.read("results").collect()] == [(1, d1)]
    try:
        check_complete(src, "2021-05-01")
        raise AssertionError("a delivery without dimensions must be refused")
    except IncompleteDelivery:
        pass
