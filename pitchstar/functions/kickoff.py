"""Validation of staged rows and parsing of their kick-off time.

A staged row is valid when all six fields are non-NULL, ``date`` is eight
digits forming a real ``yyyyMMdd`` calendar day and ``time`` is ``H:MM`` or
``HH:MM`` with hour 0-23 and minute 00-59. Parsing builds the timestamp from
regex groups with ``try_make_timestamp_ntz``, so no time zone is involved and
bad values give NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchstar.schemas import STAGING_COLUMNS

DATE_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"

# Order in which the rules are checked; a row is reported under the first it breaks.
REASONS = [f"null_{c}" for c in STAGING_COLUMNS] + ["bad_date", "bad_time"]


def _group(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).try_cast("int")


def parse_date(date: Column) -> Column:
    """``yyyyMMdd`` text to a DATE, NULL unless it is eight digits of a real day."""
    ok = date.rlike(DATE_PATTERN)
    ts = F.try_make_timestamp_ntz(
        _group(date, DATE_PATTERN, 1), _group(date, DATE_PATTERN, 2), _group(date, DATE_PATTERN, 3),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(ok, F.to_date(ts))


def parse_kickoff(date: Column, time: Column) -> Column:
    """Wall-clock kick-off from ``yyyyMMdd`` and ``H:MM`` strings, or NULL."""
    ok = date.rlike(DATE_PATTERN) & time.rlike(TIME_PATTERN)
    ts = F.try_make_timestamp_ntz(
        _group(date, DATE_PATTERN, 1),
        _group(date, DATE_PATTERN, 2),
        _group(date, DATE_PATTERN, 3),
        _group(time, TIME_PATTERN, 1),
        _group(time, TIME_PATTERN, 2),
        F.lit(0),
    )
    return F.when(ok, ts)


def invalid_reason(prefix: str = "") -> Column:
    """The first rule a staged row breaks, or NULL for a valid row."""
    def col(c: str) -> Column:
        return F.col(prefix + c)

    expr = None
    for c in STAGING_COLUMNS:
        cond = col(c).isNull()
        expr = F.when(cond, F.lit(f"null_{c}")) if expr is None else expr.when(cond, F.lit(f"null_{c}"))
    expr = expr.when(parse_date(col("date")).isNull(), F.lit("bad_date"))
    expr = expr.when(~col("time").rlike(TIME_PATTERN), F.lit("bad_time"))
    return expr


def with_validation(df, prefix: str = ""):
    """Add ``start_time`` and ``reason`` (NULL when valid) to staged rows."""
    # A kick-off is only found when date and time are right, so most rows need no further look at either.
    broken = F.col("start_time").isNull()
    for c in STAGING_COLUMNS:
        broken = broken | F.col(prefix + c).isNull()
    return df.withColumn("start_time", parse_kickoff(F.col(prefix + "date"), F.col(prefix + "time"))).withColumn(
        "reason", F.when(broken, invalid_reason(prefix))
    )


def valid_rows(df):
    """Staged rows that may enter the star, with their parsed ``start_time``."""
    return with_validation(df).where(F.col("reason").isNull()).drop("reason")
