"""Calendar expressions over wall-clock (time-zone free) timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: int, month: int) -> Column:
    """First instant of a calendar month as a TIMESTAMP_NTZ literal."""
    return F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_range(year: int, month: int) -> tuple[Column, Column]:
    """Half-open [start, end) bounds of a month, so a filter on them reaches the scan."""
    start = month_start(year, month)
    return start, start + F.expr("INTERVAL 1 MONTH")


def day_range(day: str) -> tuple[Column, Column]:
    """Half-open [start, end) bounds of one calendar day given as yyyy-MM-dd."""
    start = F.to_timestamp_ntz(F.lit(day), F.lit("yyyy-MM-dd"))
    return start, start + F.expr("INTERVAL 1 DAY")


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with 0 = Sunday up to 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def calendar_parts(ts: Column) -> list[Column]:
    """The six parts of the time dimension: hour, day, ISO week, month, year, weekday.

    The week is the ISO 8601 week number while the year stays the calendar
    year, so 2021-01-01 is week 53 of year 2021.
    """
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        weekday_sunday0(ts).alias("weekday"),
    ]


def file_day(file_name: Column) -> Column:
    """The date in a daily file's name: its last run of eight digits, read as yyyyMMdd."""
    from pitchstar.functions.kickoff import parse_date

    return parse_date(F.regexp_extract(file_name, r"^.*([0-9]{8})", 1))


def season_of(ts: Column) -> Column:
    """Season named by the year it starts in; a season runs 1 July to 30 June."""
    return F.when(F.month(ts) >= 7, F.year(ts)).otherwise(F.year(ts) - 1).cast("int")


def date_spine_between(bounds, lo: str, hi: str, col: str = "day"):
    """Explode each row's inclusive [lo, hi] date range of a bounds DataFrame into days."""
    return bounds.select(
        F.explode(
            F.when(F.col(lo) <= F.col(hi), F.sequence(F.col(lo), F.col(hi))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias(col)
    )


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_micros(ts: Column) -> Column:
    """Microseconds of a wall-clock timestamp since 1970-01-01 00:00, with no time zone applied."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def ntz_from_micros(micros: Column) -> Column:
    """Inverse of :func:`ntz_micros`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())
