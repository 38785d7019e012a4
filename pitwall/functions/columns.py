"""Column expressions shared by the jobs.  All are built-in Spark functions, so they
stay inside whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day written HH:MM:SS on a 24-hour clock.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# An integer written in decimal, as the running order is.
INTEGER_TEXT = r"^-?[0-9]+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename="name.forename", surname="name.surname") -> Column:
    """Forename, one space, surname, each exactly as delivered.

    ``concat`` (not ``concat_ws``) so that a missing part, or a missing name struct,
    gives NULL instead of a half name."""
    return F.concat(col(forename), F.lit(" "), col(surname))


def valid_time_of_day(time="time") -> Column:
    """TRUE when the text is a real HH:MM:SS time of day; never NULL."""
    return F.coalesce(col(time).rlike(TIME_OF_DAY), F.lit(False))


def race_start(date="date", time="time") -> Column:
    """The start instant of a race from its DATE and HH:MM:SS text, read in UTC.

    NULL when the date is NULL or the time is not a valid time of day ('\\N', empty,
    'TBC', '14:00', '25:00:00'); it never raises, whatever the ANSI setting.  The offset
    is part of the parsed text, so the session time zone does not change the instant."""
    text = F.concat(F.date_format(col(date), "yyyy-MM-dd"), F.lit(" "), col(time), F.lit(" +00:00"))
    return F.when(
        col(date).isNotNull() & valid_time_of_day(time),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss XXX")),
    )


def win_flag(position="position") -> Column:
    """TRUE for a win, otherwise NULL, so that ``count`` counts wins."""
    return F.when(col(position) == 1, F.lit(True))


def wins(position="position") -> Column:
    """Number of rows with position 1 (0 when there are none)."""
    return F.count(win_flag(position))


def position_score(position="position", cutoff: int = 10) -> Column:
    """Scores first place ``cutoff`` points down to one point for place ``cutoff``."""
    return (F.lit(cutoff + 1) - col(position)).cast("int")


def truncate_to_int(c) -> Column:
    """Drops the fraction toward zero (12.5 gives 12, -0.5 gives 0)."""
    return col(c).cast("int")


def integer_text(c) -> Column:
    """The integer held by a text column, or NULL when the text is not an integer."""
    return F.when(col(c).rlike(INTEGER_TEXT), F.expr("try_cast(" + _sql_name(c) + " AS BIGINT)"))


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def null_safe_equal(left, right, names) -> Column:
    """Conjunction of ``left.c <=> right.c`` over ``names``."""
    return reduce(lambda a, b: a & b, [left[n].eqNullSafe(right[n]) for n in names])


def any_null(names) -> Column:
    """TRUE when any of the named columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])


def measures(score="calculated_points") -> list[Column]:
    """Row count, total and mean score: the three measures of the dominance reports."""
    return [
        F.count(F.lit(1)).alias("total_races"),
        F.sum(col(score)).cast("bigint").alias("total_points"),
        F.avg(col(score)).cast("double").alias("avg_points"),
    ]
