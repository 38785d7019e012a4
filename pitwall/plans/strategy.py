"""Pit strategy: what a stop before the car ahead was worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.laps import laps, pit_stops
from pitwall.sources.readers import FeedTables


def undercut_outcomes(feeds: FeedTables) -> DataFrame:
    """Stops made before the car directly ahead made its own, with the place and time they gained.

    An attempt starts on the stop lap of a driver and ends one lap after the rival's next stop; the
    driver must not stop again before that. Running sums of each car's lap times turn the time over any
    stretch of laps into a difference of two rows, so an attempt meets four laps instead of all between."""
    digits = F.when(F.col("position").rlike(r"\A[0-9]+\z"), F.col("position").try_cast("bigint"))
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    stops = pit_stops(feeds).where("lap is not null").groupBy("raceId", "driverId").agg(F.collect_set("lap").alias("stops"))
    timed = laps(feeds).join(stops.select("raceId").distinct(), "raceId", "left_semi").select(
        "raceId", "driverId", "lap", digits.alias("place"),
        F.struct(F.coalesce(F.sum("milliseconds").over(so_far), F.lit(0)).alias("ms"), F.count("milliseconds").over(so_far).alias("laps")).alias("run"))

    before = timed.where("place is not null")
    own = before.join(stops, ["raceId", "driverId"]).where(F.array_contains("stops", F.col("lap") + 1))
    ahead = before.groupBy("raceId", "lap", (F.col("place") + 1).alias("place")).agg(
        F.count(F.lit(1)).alias("cars"), F.min(F.struct("driverId", "run")).alias("rival")).where("cars = 1")
    met = own.join(ahead, ["raceId", "lap", "place"]).select(
        "raceId", "driverId", (F.col("lap") + 1).alias("stop_lap"), "stops", F.col("run").alias("own_start"),
        F.col("rival.driverId").alias("rivalId"), F.col("rival.run").alias("rival_start"))

    rivals = stops.select("raceId", F.col("driverId").alias("rivalId"), F.col("stops").alias("rival_stops"))
    attempts = met.join(rivals, ["raceId", "rivalId"]).where(~F.array_contains("rival_stops", F.col("stop_lap")))
    attempts = attempts.withColumn("rival_stop_lap", F.array_min(F.filter("rival_stops", lambda x: x > F.col("stop_lap"))))
    again = F.exists("stops", lambda x: (x > F.col("stop_lap")) & (x <= F.col("rival_stop_lap")))
    attempts = attempts.where(F.col("rival_stop_lap").isNotNull() & ~again).withColumn("end", F.col("rival_stop_lap") + 1)

    at_end = lambda driver, name: timed.select("raceId", F.col("driverId").alias(driver), F.col("lap").alias("end"), F.struct("place", "run").alias(name))
    ended = attempts.join(at_end("driverId", "own_end"), ["raceId", "driverId", "end"], "left").join(at_end("rivalId", "rival_end"), ["raceId", "rivalId", "end"], "left")
    # NULL unless every lap from the stop to the end has a time
    time = lambda car: F.when(F.col(f"{car}_end.run.laps") - F.col(f"{car}_start.laps") == F.col("end") - F.col("stop_lap") + 1,
                              F.col(f"{car}_end.run.ms") - F.col(f"{car}_start.ms"))
    return ended.select("raceId", "driverId", "stop_lap", "rivalId", "rival_stop_lap",
                        (F.col("own_end.place") < F.col("rival_end.place")).alias("gained_place"), (time("rival") - time("own")).alias("gained_ms"))
