"""Fixed schemas of the raw inputs, the staging table and the star tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The six positional fields of one daily CSV record, all untyped text.
STAGING_COLUMNS = ["country", "competition", "time", "home", "away", "date"]
STAGING = StructType([StructField(c, StringType(), True) for c in STAGING_COLUMNS])

MATCH_FILES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), False),
        StructField("arrived_at", TimestampNTZType(), False),
    ]
)

RESULT_PAGES = StructType(
    [
        StructField("page_date", DateType(), False),
        StructField("url", StringType(), False),
        StructField("status_code", IntegerType(), False),
        StructField("html", StringType(), True),
        StructField("fetched_at", TimestampNTZType(), False),
    ]
)

COMPETITIONS = StructType(
    [
        StructField("competition_id", LongType(), False),
        StructField("name", StringType(), False),
        StructField("country", StringType(), False),
        StructField("alternative_names", StringType(), True),
    ]
)

TEAMS = StructType(
    [
        StructField("team_id", LongType(), False),
        StructField("name", StringType(), False),
        StructField("country", StringType(), False),
        StructField("alternative_names", StringType(), True),
    ]
)

EVENTS = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("start_time", TimestampNTZType(), False),
        StructField("home_id", LongType(), False),
        StructField("away_id", LongType(), False),
        StructField("competition_id", LongType(), False),
    ]
)

TIMES = StructType(
    [
        StructField("start_time", TimestampNTZType(), False),
        StructField("hour", IntegerType(), True),
        StructField("day", IntegerType(), True),
        StructField("week", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("year", IntegerType(), True),
        StructField("weekday", IntegerType(), True),
    ]
)

# Columns of a loaded fact joined back to the names its ids stand for.
NAMED_EVENT_COLUMNS = [
    "event_id",
    "start_time",
    "competition",
    "country",
    "home",
    "away",
    "competition_id",
    "home_id",
    "away_id",
]
