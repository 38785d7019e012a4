"""Ranks over ranges of the sort key against rank(); all rows are made up for the test."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.ranks import with_rank

SCHEMA = "id int, team string, points double, wins int"


def _expected(rows, groups):
    window = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("points"), F.desc_nulls_last("wins"))
    return sorted(rows.withColumn("rank", F.rank().over(window)).collect(), key=lambda r: r.id)


def test_equals_rank_with_large_ties_and_nulls(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([0.0, -0.0, None, round(rng.random() * 40) / 4, rng.random()]), rng.choice([0, 0, 1, 2, None])) for i in range(900)]
    # one value that most ranges end on, so ties lie at many boundaries
    rows += [(1000 + i, "a", 5.0, i % 2) for i in range(1500)] + [(5000, "alone", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    for groups in ([], ["team"]):
        for ranges in (2, 64):
            assert sorted(with_rank(df, groups, ["points", "wins"], ranges=ranges).collect(), key=lambda r: r.id) == _expected(df, groups)
    assert with_rank(df.where("false"), ["team"], ["points"]).count() == 0
