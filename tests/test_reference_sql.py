"""Each job that has reference SQL must return the same rows as that SQL at sf0.01."""

import os

import pytest

from compare import duckdb_rows, in_order, normalized
from pitwall import jobs
from pitwall.plans import sql
from pitwall.sources.feeds import FEEDS


AUDIT = {"created_date", "updated_date", "ingestion_date"}
ORDERED = {"dominant_drivers", "dominant_teams", "ranked_drivers", "ranked_teams", "top_driver_trend",
           "top_team_trend"}


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, sf_dir, name):
    cols, expected = duckdb_rows(sql.load(name), sf_dir, FEEDS)
    got = getattr(jobs, name)(spark, sf_dir)
    # Load times are open: the reference SQL leaves them out.
    assert set(got.columns) - set(cols) <= AUDIT
    rows = got.select(*cols).collect()
    assert normalized(rows) == normalized(expected)
    if name in ORDERED:
        assert in_order(rows) == in_order(expected)
