"""What was known when: the listings of the daily CSV files over time.

A listing has two times: the kick-off that it states, and the span in which the
delivered files held it. A later delivery of a file replaces the earlier one, so
a listing is known from the delivery that brings it until the first one without
it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchstar.functions.kickoff import valid_rows
from pitchstar.sources.csv_files import distinct_deliveries, parse_records, record_lines

LISTING = ["file_name", "start_time", "competition", "country", "home", "away"]


def listing_spans(match_files: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """One row per listing and unbroken span of deliveries that held it: known_from, and known_to (NULL if still known).

    A listing that leaves and returns has several rows. Of one that a delivery
    holds k times, each copy has spans of its own. With ``as_of`` (wall-clock
    time), only what was known at that moment.
    """
    lines = distinct_deliveries(match_files)
    in_order = Window.partitionBy("file_name").orderBy("arrived_at")
    deliveries = lines.select("file_name", "arrived_at").distinct().select(
        "*", F.row_number().over(in_order).alias("delivery"), F.lead("arrived_at").over(in_order).alias("replaced_at")
    )
    listed = valid_rows(parse_records(record_lines(lines), "arrived_at"))
    counted = listed.groupBy(*LISTING, "arrived_at").agg(F.count(F.lit(1)).alias("copies"))
    copies = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    held = copies.join(deliveries, ["file_name", "arrived_at"])

    # Successive deliveries differ from their rank among those that hold the copy by the same number.
    gaps = F.col("delivery") - F.row_number().over(Window.partitionBy(*LISTING, "copy").orderBy("delivery"))
    spans = held.withColumn("span", gaps).groupBy(*LISTING, "copy", "span").agg(
        F.min("arrived_at").alias("known_from"), F.max_by("replaced_at", "delivery").alias("known_to")
    )
    if as_of is not None:
        moment = F.lit(str(as_of)).cast("timestamp_ntz")
        spans = spans.where((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))
    return spans.select(*LISTING, "known_from", "known_to")
