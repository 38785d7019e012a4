"""The one-pass "as ingested" views, the replayed tables and the streams must agree.

Runs over the small tables with nulls, repeated rows and repeated keys when present,
otherwise over sf0.001."""

import os

import pytest
from pyspark.sql import functions as F
from pitwall.plans.asof import facts_as_ingested, results_as_ingested
from pitwall.plans.layout import Warehouse
from pitwall.plans.pipeline import replay_all_deliveries
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import FeedTables


def same_rows(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def source_dir(data_dir):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    for candidate in (os.path.join(data_dir, "odd"), odd, os.path.join(data_dir, "sf0.001")):
        if os.path.exists(os.path.join(candidate, "results.parquet")):
            return candidate
    pytest.skip("no test tables")


@pytest.fixture(scope="module")
def replayed(spark, source_dir, tmp_path_factory):
    src = FeedTables(spark, source_dir)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("replay")))
    replay_all_deliveries(spark, src, wh).collect()
    return src, wh


def _processed(wh, table, feed_name):
    f = FEEDS[feed_name]
    back = {out: raw for out, raw in f.columns}
    return wh.read(table).select(*[F.col(out).alias(back[out]) for out, _ in f.columns])


@pytest.mark.parametrize("feed_name,table", [("results", "results"), ("lap_times", "laptimes"),
                                             ("pit_stops", "pitstops"), ("qualifying", "qualifying")])
def test_facts_as_ingested_equal_replayed_tables(replayed, feed_name, table):
    src, wh = replayed
    f = FEEDS[feed_name]
    view = facts_as_ingested(src, feed_name).select(*[raw for _, raw in f.columns])
    same_rows(view, _processed(wh, table, feed_name))


def test_results_keep_delivery_of_latest_writer(replayed):
    src, wh = replayed
    view = results_as_ingested(src).select("resultId", "raceId", "file_date")
    stored = wh.read("results").select(F.col("result_id").alias("resultId"),
                                       F.col("race_id").alias("raceId"), "file_date")
    same_rows(view, stored)


def test_one_pass_quarantine_equals_quarantine_table(replayed):
    from pitwall.plans.quality import quarantined_rows

    src, wh = replayed
    stored = wh.read_quarantine(["results", "pitstops", "laptimes", "qualifying"])
    same_rows(quarantined_rows(src), stored.select("feed", "file_date", "reason", "row_json"))
