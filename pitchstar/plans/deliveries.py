"""Deliveries of the daily CSV files: lateness, re-deliveries, control totals and corrections.

A delivery is the set of lines sharing ``(file_name, arrived_at)``; rows that
are equal in all columns are copies of one delivery and count once. Every
report is a grouped aggregate over deliveries or lines; the largest group is
one file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchstar.functions.calendar import file_day
from pitchstar.functions.kickoff import invalid_reason, valid_rows
from pitchstar.operators.keys import dense_index
from pitchstar.operators.star import keyed_facts
from pitchstar.plans.loads import grow_dimensions, grow_times
from pitchstar.schemas import STAGING_COLUMNS
from pitchstar.session import checkpoint_root
from pitchstar.sources import csv_files
from pitchstar.sources.warehouse import Star


# DuckDB statements of file_deliveries and late_files over a match_files view,
# used to test them. A delivery's content is its sorted list of (line_no, line).
FILE_DELIVERIES_SQL = """
WITH lines AS (SELECT DISTINCT file_name, arrived_at, line_no, line FROM match_files),
deliveries AS (
    SELECT file_name, arrived_at, list((line_no, line) ORDER BY line_no, line) AS content
    FROM lines GROUP BY file_name, arrived_at
),
compared AS (
    SELECT *, first(content ORDER BY arrived_at) OVER (PARTITION BY file_name) AS first_content
    FROM deliveries
)
SELECT file_name,
       CAST(try_strptime(regexp_extract(file_name, '^.*([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_day,
       count(*) AS deliveries,
       min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at,
       bool_or(content IS DISTINCT FROM first_content) AS changed
FROM compared GROUP BY file_name
"""

LATE_FILES_SQL = """
WITH firsts AS (
    SELECT file_name,
           CAST(try_strptime(regexp_extract(file_name, '^.*([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_day,
           min(arrived_at) AS first_arrived_at
    FROM match_files GROUP BY file_name
)
SELECT file_name, file_day, first_arrived_at,
       CAST(date_diff('day', file_day, CAST(first_arrived_at AS DATE)) AS INTEGER) AS days_late
FROM firsts
WHERE date_diff('day', file_day, CAST(first_arrived_at AS DATE)) > 2
"""


def file_deliveries(match_files: DataFrame) -> DataFrame:
    """Per file: deliveries, first and last arrival, and whether a later delivery changed its lines.

    All deliveries of a file are alike exactly when every distinct line of it
    is in as many deliveries as the file has.
    """
    per_line = match_files.groupBy("file_name", "line_no", "line").agg(F.count_distinct("arrived_at").alias("_n"))
    rarest = per_line.groupBy("file_name").agg(F.min("_n").alias("_rarest"))
    per_file = match_files.groupBy("file_name").agg(
        F.count_distinct("arrived_at").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return per_file.join(rarest, "file_name").select(
        "file_name",
        file_day(F.col("file_name")).alias("file_day"),
        "deliveries",
        "first_arrived_at",
        "last_arrived_at",
        (F.col("_rarest") < F.col("deliveries")).alias("changed"),
    )


def late_files(match_files: DataFrame, max_days: int = 2) -> DataFrame:
    """Files whose first delivery came more than ``max_days`` calendar days after their day."""
    first = match_files.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrived_at"))
    out = first.select(
        "file_name",
        file_day(F.col("file_name")).alias("file_day"),
        "first_arrived_at",
    ).withColumn("days_late", F.datediff(F.to_date("first_arrived_at"), F.col("file_day")).cast("int"))
    return out.where(F.col("days_late") > max_days)


def late_match_rows(staged: DataFrame) -> DataFrame:
    """Valid staged rows listed in the file of a later day than the day they were played."""
    v = valid_rows(staged).select(
        "file_name", "line_no", file_day(F.col("file_name")).alias("file_day"), F.to_date("start_time").alias("match_day")
    )
    return v.where(F.col("match_day") < F.col("file_day")).withColumn(
        "days_late", F.datediff("file_day", "match_day").cast("int")
    )


def staging_count(match_files: DataFrame) -> DataFrame:
    """Control totals of the CSV load in one pass: staged rows, valid rows, malformed lines."""
    recs = csv_files.record_lines(csv_files.current_lines(match_files))
    parsed = F.from_csv(F.col("line"), csv_files.STAGING_DDL, csv_files.CSV_OPTIONS)
    six = F.col("n_fields") == 6
    fields = recs.select("n_fields", *[parsed[c].alias(c) for c in STAGING_COLUMNS])
    checked = fields.withColumn("_bad", invalid_reason().isNotNull())
    totals = checked.agg(
        F.count(F.when(six, 1)).alias("staged_rows"),
        F.count(F.when(six & ~F.col("_bad"), 1)).alias("valid_rows"),
        F.count(F.when(F.col("n_fields").isNull() | ~six, 1)).alias("malformed_lines"),
    )
    return totals.select(*[F.col(c).cast("long") for c in ["staged_rows", "valid_rows", "malformed_lines"]])


def apply_deliveries(star: Star, match_files: DataFrame) -> None:
    """Apply every delivery that is newer than what the star holds of its file.

    All of them grow the dimensions. The latest delivery of each file gives
    the file's facts, written as a new batch that names the file of each fact.
    One append to ``file_versions`` then makes that batch the current one of
    its files, which replaces their earlier facts in one step, also when the
    new delivery has no valid row. Stored ids never change. An interrupted run
    leaves the current facts as they were and can be started again.

    Deliveries must come whole: more lines of an applied one are ignored.
    """
    checkpoint_root(star.spark)
    applied = star.file_versions().groupBy("file_name").agg(F.max("arrived_at").alias("_applied"))
    deliveries = match_files.select("file_name", "arrived_at").distinct().join(applied, "file_name", "left")
    new = deliveries.where(F.col("_applied").isNull() | (F.col("arrived_at") > F.col("_applied"))).drop("_applied")
    new = new.checkpoint(eager=True)
    if new.isEmpty():
        return
    latest = new.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    lines = csv_files.distinct_deliveries(match_files.join(new, ["file_name", "arrived_at"], "left_semi"))
    staged = valid_rows(csv_files.parse_records(csv_files.record_lines(lines), "arrived_at")).checkpoint(eager=True)

    grow_dimensions(star, staged)
    final = staged.join(latest, ["file_name", "arrived_at"], "left_semi")
    batch_id = star.next_batch_id()
    found = final.agg(F.count(F.lit(1)).alias("n"), F.min("start_time").alias("first"), F.max("start_time").alias("last")).first()
    start = star.first_event_id(batch_id, found["n"])
    facts = keyed_facts(final, star.competitions(), star.teams())
    order = ["start_time", "competition_id", "home_id", "away_id", "file_name"]
    star.write_events(dense_index(facts.select(*order), "event_id", start, order=order), batch_id)
    star.mark_batch(batch_id, start)
    if found["n"]:
        grow_times(star, final, found["first"], found["last"])
    star.append("file_versions", latest.withColumn("batch_id", F.lit(batch_id).cast("long")))


def file_correction_upsert(spark: SparkSession, match_files: DataFrame, root: str) -> DataFrame:
    """Bring the star under ``root`` to the latest content of every file; returns its named facts.

    The star is created if missing. Running again with more deliveries applies
    only those. First deliveries are applied before corrections, in two
    batches, however often a file arrived.
    """
    star = Star(spark, root)
    star.create(if_missing=True)
    first = match_files.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    apply_deliveries(star, match_files.join(first, ["file_name", "arrived_at"], "left_semi"))
    apply_deliveries(star, match_files)
    return star.named_events()
