"""Daily feeds that are overdue: which day's file had not come by 7 o'clock the next morning.

A feed is what its file names have after their date. Each feed keeps a small
state: the next day it owes and the files that came for days not yet judged. An
event-time timer goes off once the due time of that day has passed, so a silent
feed is reported as well, without waiting for its next file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitchstar.functions.calendar import file_day, ntz_from_micros, ntz_micros
from pitchstar.session import checkpoint_root
from pitchstar.streaming.files import FILES_PER_BATCH, delivery_stream, run_available
from pitchstar.streaming.ledger import create_if_missing, write_batch

DUE_HOUR = 7  # of the next day
DAY_MS = 24 * 3600 * 1000

# What happened to a feed's file of a day: it arrived (at that microsecond), or it was found missing (null).
NEWS = StructType(
    [StructField("feed", StringType()), StructField("day", LongType()), StructField("arrived", LongType()), StructField("batch_id", LongType())]
)
STATE = "first_arrived long, next_day long, days array<long>"


def _due_ms(day):
    """When the file of ``day`` (a number, or a column of them) is due, in milliseconds of wall-clock time."""
    return (day + 1) * DAY_MS + DUE_HOUR * 3600 * 1000


def feed_of(file_name: Column) -> Column:
    """The part of a file's name after its last date."""
    return F.regexp_extract(file_name, r"^.*[0-9]{8}(.*)$", 1)


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop repeats within each batch: a file's lines become one arrival before they are shuffled."""
    for batch in batches:
        if batch.num_rows:
            yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def watch_feed(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass arrivals on; when a day's due time has passed without its file, report it.

    The state holds the feed's first arrival, the first day not yet judged, and
    the days from then on whose file has come in time.
    """
    if key[0] is None:  # files without a date belong to no feed; they only move the clock
        return
    first, next_day, days = state.get if state.exists else (None, None, [])
    days = set(days)
    if not state.hasTimedOut:
        for part in rows:
            earliest = int(part["arrived"].min())
            begins = int(part.loc[part["arrived"] == earliest, "day"].min())
            if first is None or earliest < first:
                first, next_day = earliest, begins
            elif earliest == first:
                next_day = min(next_day, begins)
            days.update(part.loc[part["arrived"] <= 1000 * _due_ms(part["day"]), "day"].tolist())
            yield part[["feed", "day", "arrived"]]
    # The watermark stays a millisecond behind the latest arrival.
    now = state.getCurrentWatermarkMs() + 1
    missing = []
    while _due_ms(next_day) <= now:
        if next_day not in days:
            missing.append(next_day)
        next_day += 1
    if missing:
        yield pd.DataFrame({"feed": key[0], "day": missing, "arrived": pd.array([None] * len(missing), "Int64")})
    state.update((first, next_day, sorted(d for d in days if d >= next_day)))
    state.setTimeoutTimestamp(max(_due_ms(next_day) - 2, now))


def feed_news(lines: DataFrame) -> DataFrame:
    """Stream of (feed, day, arrived): every arrival, and every day found missing, from delivered lines."""
    day = F.unix_date(file_day(F.col("file_name"))).cast("long")
    feed = F.when(day.isNotNull(), feed_of(F.col("file_name")))
    arrivals = lines.select(feed.alias("feed"), day.alias("day"), ntz_micros(F.col("arrived_at")).alias("arrived"))
    arrivals = arrivals.mapInArrow(_once, "feed string, day long, arrived long")
    timed = arrivals.withColumn("at", F.timestamp_micros("arrived")).withWatermark("at", "1 millisecond")
    return timed.groupBy("feed").applyInPandasWithState(
        watch_feed, "feed string, day long, arrived long", STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def run_overdue_watch(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Judge the feeds by what has landed; returns (feed, file_day, arrived_at) of every file that was overdue.

    A feed owes a file for each day from that of its first arrival on, due at
    07:00 the next day; an arrival at that very moment is in time. ``arrived_at``
    is NULL while the file is missing. Files without a date are ignored.
    """
    checkpoint_root(spark)
    path = f"{root}/feed_news"
    create_if_missing(spark, path, NEWS)

    def handle(news: DataFrame, batch_id: int) -> None:
        write_batch(news.withColumn("batch_id", F.lit(batch_id).cast("long")), path)

    run_available(feed_news(delivery_stream(spark, landing, files_per_trigger)), handle, checkpoint)
    known = spark.read.schema(NEWS).parquet(path).groupBy("feed", "day").agg(
        F.min("arrived").alias("arrived"), F.bool_or(F.col("arrived").isNull()).alias("missed")
    )
    late = known.where(F.col("missed") & (F.col("arrived").isNull() | (F.col("arrived") > 1000 * _due_ms(F.col("day")))))
    return late.select("feed", F.date_from_unix_date(F.col("day").cast("int")).alias("file_day"), ntz_from_micros(F.col("arrived")).alias("arrived_at"))
