"""Declarations of the eight raw feeds of the racing archive.

Each feed arrives once per delivery (a dated folder, labelled by ``file_date``).
A :class:`Feed` records everything the generic ingestion code needs: the declared
raw schema, where the raw file lives inside a delivery folder and how it is read,
how raw columns map to processed columns, the merge key and how the processed
table is partitioned.  Schemas are always declared, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
DOUBLE = T.DoubleType()
FLOAT = T.FloatType()
DATE = T.DateType()

NAME_STRUCT = T.StructType(
    [T.StructField("forename", STRING), T.StructField("surname", STRING)]
)


# Text is kept exactly as delivered: CSV must not trim spaces around values.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class Feed:
    """One raw feed and the processed table it loads.

    ``columns`` maps processed column names to raw column names, in processed order;
    a value of ``None`` marks a column that the conform step derives.  ``keys`` are
    processed column names of the merge key (empty for refreshed dimensions).
    ``raw_keys`` are the same key parts in raw names, used by pre-write checks.
    """

    name: str
    table: str
    kind: str  # "dimension" (full refresh) or "fact" (keyed upsert)
    raw_schema: T.StructType  # schema of a delivery file, without file_date
    raw_file: str  # path inside a delivery folder
    raw_format: str  # "csv" or "json"
    raw_options: dict = field(default_factory=dict)
    columns: tuple = ()
    keys: tuple = ()
    raw_keys: tuple = ()
    keep_file_date: bool = True

    @property
    def schema(self) -> T.StructType:
        """Schema of the feed as a table holding every delivery."""
        return T.StructType(list(self.raw_schema.fields) + [T.StructField("file_date", STRING)])

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]


CIRCUITS = Feed(
    name="circuits",
    table="circuits",
    kind="dimension",
    raw_schema=_schema(
        ("circuitId", BIGINT), ("circuitRef", STRING), ("name", STRING), ("location", STRING),
        ("country", STRING), ("lat", DOUBLE), ("lng", DOUBLE), ("alt", INT), ("url", STRING),
    ),
    raw_file="circuits.csv",
    raw_format="csv",
    raw_options={"header": "true", **KEEP_SPACES},
    columns=(
        ("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
        ("location", "location"), ("country", "country"), ("latitude", "lat"),
        ("longitude", "lng"), ("altitude", "alt"),
    ),
    raw_keys=("circuitId",),
)

RACES = Feed(
    name="races",
    table="races",
    kind="dimension",
    raw_schema=_schema(
        ("raceId", BIGINT), ("year", INT), ("round", INT), ("circuitId", BIGINT), ("name", STRING),
        ("date", DATE), ("time", STRING), ("url", STRING),
    ),
    raw_file="races.csv",
    raw_format="csv",
    raw_options={"header": "true", **KEEP_SPACES},
    columns=(
        ("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
        ("circuit_id", "circuitId"), ("name", "name"),
    ),
    raw_keys=("raceId",),
    keep_file_date=False,
)

CONSTRUCTORS = Feed(
    name="constructors",
    table="constructors",
    kind="dimension",
    raw_schema=_schema(
        ("constructorId", BIGINT), ("constructorRef", STRING), ("name", STRING),
        ("nationality", STRING), ("url", STRING),
    ),
    raw_file="constructors.json",
    raw_format="json",
    columns=(
        ("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
        ("name", "name"), ("nationality", "nationality"),
    ),
    raw_keys=("constructorId",),
)

DRIVERS = Feed(
    name="drivers",
    table="drivers",
    kind="dimension",
    raw_schema=_schema(
        ("driverId", BIGINT), ("driverRef", STRING), ("number", INT), ("code", STRING),
        ("name", NAME_STRUCT), ("dob", STRING), ("nationality", STRING), ("url", STRING),
    ),
    raw_file="drivers.json",
    raw_format="json",
    columns=(
        ("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
        ("code", "code"), ("name", None), ("dob", "dob"), ("nationality", "nationality"),
    ),
    raw_keys=("driverId",),
)

RESULTS = Feed(
    name="results",
    table="results",
    kind="fact",
    raw_schema=_schema(
        ("resultId", BIGINT), ("raceId", BIGINT), ("driverId", BIGINT), ("constructorId", BIGINT),
        ("number", INT), ("grid", INT), ("position", INT), ("positionText", STRING),
        ("positionOrder", INT), ("points", FLOAT), ("laps", INT), ("time", STRING),
        ("milliseconds", INT), ("fastestLap", INT), ("rank", INT), ("fastestLapTime", STRING),
        ("fastestLapSpeed", STRING), ("statusId", INT),
    ),
    raw_file="results.json",
    raw_format="json",
    columns=(
        ("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
        ("position", "position"), ("position_text", "positionText"),
        ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
        ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
        ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
        ("fastestLapSpeed", "fastestLapSpeed"),
    ),
    keys=("result_id", "race_id"),
    raw_keys=("resultId", "raceId"),
)

PIT_STOPS = Feed(
    name="pit_stops",
    table="pitstops",
    kind="fact",
    raw_schema=_schema(
        ("raceId", BIGINT), ("driverId", BIGINT), ("stop", STRING), ("lap", INT), ("time", STRING),
        ("duration", STRING), ("milliseconds", INT),
    ),
    raw_file="pit_stops.json",
    raw_format="json",
    raw_options={"multiLine": "true"},
    columns=(
        ("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"), ("lap", "lap"),
        ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds"),
    ),
    keys=("race_id", "driver_id", "stop"),
    raw_keys=("raceId", "driverId", "stop"),
    keep_file_date=False,
)

LAP_TIMES = Feed(
    name="lap_times",
    table="laptimes",
    kind="fact",
    raw_schema=_schema(
        ("raceId", BIGINT), ("driverId", BIGINT), ("lap", INT), ("position", STRING),
        ("duration", STRING), ("milliseconds", INT),
    ),
    raw_file="lap_times",
    raw_format="csv",
    raw_options={"header": "false", **KEEP_SPACES},
    columns=(
        ("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"), ("position", "position"),
        ("duration", "duration"), ("milliseconds", "milliseconds"),
    ),
    keys=("race_id", "driver_id", "lap"),
    raw_keys=("raceId", "driverId", "lap"),
    keep_file_date=False,
)

QUALIFYING = Feed(
    name="qualifying",
    table="qualifying",
    kind="fact",
    raw_schema=_schema(
        ("qualifyId", BIGINT), ("raceId", BIGINT), ("driverId", BIGINT), ("constructorId", BIGINT),
        ("number", INT), ("position", INT), ("q1", STRING), ("q2", STRING), ("q3", STRING),
    ),
    raw_file="qualifying",
    raw_format="json",
    raw_options={"multiLine": "true"},
    columns=(
        ("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"), ("number", "number"), ("position", "position"),
        ("q1", "q1"), ("q2", "q2"), ("q3", "q3"),
    ),
    keys=("qualify_id", "race_id"),
    raw_keys=("qualifyId", "raceId"),
    keep_file_date=False,
)

# Dimensions first: a delivery's reports need its dimensions loaded.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
DIMENSIONS = tuple(f for f in FEEDS.values() if f.kind == "dimension")
FACTS = tuple(f for f in FEEDS.values() if f.kind == "fact")


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None
