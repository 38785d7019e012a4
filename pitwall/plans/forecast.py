"""What was known before each race, and how unfinished seasons may end."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import wins
from pitwall.plans.asof import latest_dimension, one_result_per_driver, race_years, results_as_ingested
from pitwall.sources.readers import FeedTables

#: Endings drawn for each season. The standard error of a chance is at most 0.0036, so one that is
#: off by 0.02 is more than five standard errors out.
ENDINGS = 20_000
ENDINGS_TOGETHER = 250  # endings that one task adds up at a time


def prerace_features(feeds: FeedTables) -> DataFrame:
    """One row per race and driver with what earlier races said about the driver, team and circuit.

    Every frame ends the day before, so neither the race itself nor others of its day leak in. The
    three frames of a driver share one shuffle on the driver."""
    races = latest_dimension(feeds, "races", ["raceId", "year", "date", "circuitId"]).where("year is not null and date is not null")
    results = one_result_per_driver(results_as_ingested(feeds)).select("raceId", "driverId", "constructorId", "grid", "position", "points")
    rows = results.join(races, "raceId").withColumn("day", F.unix_date("date"))
    before = lambda *group: Window.partitionBy(*group).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    driver, points = before("driverId"), F.col("points").cast("double")
    features = {
        "starts": F.count(F.lit(1)).over(driver),
        "retirement_rate": F.avg(F.col("position").isNull().cast("int")).over(driver),
        "season_points": F.coalesce(F.sum(points).over(before("driverId", "year")), F.lit(0.0)),
        "team_season_points": F.coalesce(F.sum(points).over(before("constructorId", "year")), F.lit(0.0)),
        "circuit_finish": F.when(F.col("circuitId").isNotNull(), F.avg("position").over(before("driverId", "circuitId"))),
        "days_since_race": F.col("day") - F.max("day").over(driver),
    }
    return rows.select(*results.columns, *(value.alias(name) for name, value in features.items()))


def _champions(drawn: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """How many of some endings of a season each driver wins; ``numbers``: the races drawn for an ending.

    The totals of all drivers are kept for these endings only, and each run race is added once, as
    often as it was drawn."""
    drivers, column = np.unique(known["driverId"].to_numpy(), return_inverse=True)
    points, wins = known["points"].fillna(0.0).to_numpy(), known["wins"].to_numpy()
    start = known["number"].isna().to_numpy()
    totals = np.zeros((2, len(drivers), len(drawn)))
    totals[0, column[start]], totals[1, column[start]] = points[start, None], wins[start, None]
    draws = np.stack(drawn["numbers"].to_numpy())
    times = np.stack([np.bincount(row, minlength=draws.max() + 1) for row in draws], axis=1)
    for number, rows in known[~start].groupby("number").indices.items():
        if number < len(times):
            rows = np.flatnonzero(~start)[rows]
            totals[0, column[rows]] += points[rows, None] * times[int(number)]
            totals[1, column[rows]] += wins[rows, None] * times[int(number)]
    first = totals[0] == totals[0].max(axis=0)
    most = np.where(first, totals[1], -1).max(axis=0)
    titles = (first & (totals[1] == most)).sum(axis=1)
    return pd.DataFrame({"race_year": drawn["season"].iloc[0], "driverId": drivers, "titles": titles})[titles > 0]


def season_forecast(feeds: FeedTables, endings: int = ENDINGS) -> DataFrame:
    """Expected final points and chance of the title for every driver of an unfinished season.

    Each race to come repeats one of the season's run races, all equally likely. Expected points
    follow from the mean. The chance of the title is the share of ``endings`` drawn at random in which
    no one has more points, or as many and more wins. Draws are hashes of their numbers, so a task
    that runs again draws the same. Only drivers who can still reach the least that some other
    driver will end with take part in them."""
    scores = results_as_ingested(feeds).groupBy("raceId", "driverId").agg(F.sum(F.col("points").cast("double")).alias("points"), wins("position").alias("wins"))
    races = race_years(feeds).where("race_year is not null").select("race_year", "raceId")
    run = races.join(scores.select("raceId").distinct(), "raceId", "left_semi")
    run = run.withColumn("number", F.row_number().over(Window.partitionBy("race_year").orderBy("raceId")) - 1)
    seasons = races.groupBy("race_year").agg(F.count(F.lit(1)).alias("races")).join(run.groupBy("race_year").agg(F.count(F.lit(1)).alias("run")), "race_year")
    seasons = seasons.where("races > run").select("race_year", "run", (F.col("races") - F.col("run")).alias("races_to_come"))

    scored = scores.join(run.select("race_year", "raceId"), "raceId").join(seasons, "race_year")
    drivers = scored.groupBy("race_year", "driverId", "run", "races_to_come").agg(
        F.sum("points").alias("points"), F.sum("wins").alias("wins"), F.max("points").alias("most"), F.min("points").alias("least"), F.count(F.lit(1)).alias("entered"))
    # a race that the driver missed brings nothing when it is repeated
    missed = F.col("entered") < F.col("run")
    final = lambda bound, pick: F.col("points") + F.col("races_to_come") * F.when(missed, pick(F.col(bound), F.lit(0.0))).otherwise(F.col(bound))
    bounds = drivers.select("race_year", "driverId", "points", "wins", final("most", F.greatest).alias("most"), final("least", F.least).alias("least"))
    sure = bounds.groupBy("race_year").agg(F.max("least").alias("sure"))
    contenders = bounds.join(sure, "race_year").where("most >= sure").select("race_year", "driverId", "points", "wins")

    every = F.sequence(F.lit(0), F.lit((endings - 1) // ENDINGS_TOGETHER))
    number = F.col("part") * ENDINGS_TOGETHER
    ending = seasons.select("*", F.explode(every).alias("part")).select(
        "*", F.explode(F.sequence(number + 1, F.least(number + ENDINGS_TOGETHER, F.lit(endings)))).alias("ending"))
    draw = lambda n: F.pmod(F.xxhash64("race_year", "ending", n), "run").cast("int")
    drawn = ending.select(F.col("race_year").alias("season"), "part", F.transform(F.sequence(F.lit(1), "races_to_come"), draw).alias("numbers"))
    # what each contender has, and what each run race brings again when it is drawn
    gains = scored.join(run, ["race_year", "raceId"]).join(contenders.select("race_year", "driverId"), ["race_year", "driverId"], "left_semi")
    known = contenders.select("race_year", F.lit(None).cast("int").alias("number"), "driverId", "points", "wins").unionByName(
        gains.select("race_year", "number", "driverId", "points", "wins"))
    known = known.select("*", F.explode(every).alias("part"))
    won = drawn.groupBy("season", "part").cogroup(known.groupBy("race_year", "part")).applyInPandas(
        _champions, "race_year int, driverId bigint, titles bigint")
    titles = won.groupBy("race_year", "driverId").agg((F.sum("titles") / endings).alias("title_chance"))
    return drivers.join(titles, ["race_year", "driverId"], "left").select(
        "race_year", "driverId", "points", "races_to_come", (F.col("points") + F.col("races_to_come") * F.col("points") / F.col("run")).alias("expected_points"),
        F.coalesce("title_chance", F.lit(0.0)).alias("title_chance"))
