"""Builds small feed tables (every delivery in one Parquet table per feed) from
Python rows, filling columns a test does not care about with NULL."""

from __future__ import annotations

import datetime as dt

from pitwall.sources.feeds import FEEDS


def write_feeds(spark, folder: str, rows_by_feed: dict[str, list[dict]]) -> str:
    for name, f in FEEDS.items():
        rows = rows_by_feed.get(name, [])
        cols = [fld.name for fld in f.schema.fields]
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, f.schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def dimensions(file_date: str, circuits, constructors, drivers, races) -> dict[str, list[dict]]:
    """Dimension rows of one delivery from compact tuples."""
    return {
        "circuits": [dict(circuitId=c, circuitRef=f"c{c}", name=f"Circuit {c}", location=loc,
                          country="Nowhere", lat=1.0, lng=2.0, alt=3, url="u", file_date=file_date)
                     for c, loc in circuits],
        "constructors": [dict(constructorId=c, constructorRef=n.lower(), name=n, nationality="X",
                              url="u", file_date=file_date) for c, n in constructors],
        "drivers": [dict(driverId=d, driverRef=f"d{d}", number=d, code="\\N",
                         name={"forename": fn, "surname": sn}, dob="2000-01-01", nationality=nat,
                         url="u", file_date=file_date) for d, fn, sn, nat in drivers],
        "races": [dict(raceId=r, year=y, round=r, circuitId=c, name=f"Race {r}",
                       date=dt.date(y, 5, 1), time=t, url="u", file_date=file_date)
                  for r, y, c, t in races],
    }


def result(file_date, result_id, race_id, driver_id, constructor_id, position, points):
    return dict(resultId=result_id, raceId=race_id, driverId=driver_id, constructorId=constructor_id,
                number=driver_id, grid=1, position=position,
                positionText=str(position) if position is not None else "R",
                positionOrder=position if position is not None else 20, points=float(points), laps=50,
                time="\\N", milliseconds=None, fastestLap=None, rank=None, fastestLapTime=None,
                fastestLapSpeed=None, statusId=1, file_date=file_date)
