"""Matches per competition and month, kept right while deliveries and corrections land.

The counts are a stored table. A micro-batch works out what the delivered files
add to each month and what their replaced deliveries had added before, and
writes new totals for the months that changed. Stored matches are never counted
again; of a replaced delivery only its own counts are read.

All tables are partitioned by micro-batch and derive from earlier ones only, so
a batch that runs again after a failure writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from pitchstar.functions.kickoff import valid_rows
from pitchstar.schemas import MATCH_FILES
from pitchstar.session import checkpoint_root
from pitchstar.sources.csv_files import parse_records, record_lines
from pitchstar.streaming.files import DELIVERED_LINES, FILES_PER_BATCH, LINE_KEY, delivery_stream, run_available
from pitchstar.streaming.ledger import before, create_if_missing, write_batch

MONTH = ["country", "competition", "year", "month"]
DELIVERY = ["file_name", "arrived_at"]
MONTH_FIELDS = [StructField(c, StringType()) for c in MONTH[:2]] + [StructField(c, IntegerType()) for c in MONTH[2:]]
BATCH = StructField("batch_id", LongType())
TABLES = {
    "delivered_lines": DELIVERED_LINES,
    "deliveries": StructType([*(MATCH_FILES[c] for c in DELIVERY), BATCH]),
    "file_counts": StructType([*(MATCH_FILES[c] for c in DELIVERY), *MONTH_FIELDS, StructField("matches", LongType()), BATCH]),
    "month_counts": StructType([*MONTH_FIELDS, StructField("matches", LongType()), BATCH]),
}


def _totals(versions: DataFrame) -> DataFrame:
    """The latest total of every month."""
    return versions.groupBy(*MONTH).agg(F.max_by("matches", "batch_id").alias("matches"))


def count_batch(root: str, lines: DataFrame, batch_id: int) -> None:
    """Apply the delivered lines of one micro-batch to the stored counts under ``root``."""
    spark = lines.sparkSession

    def earlier(name: str) -> DataFrame:
        return before(spark, f"{root}/{name}", TABLES[name], batch_id)

    def write(name: str, rows: DataFrame) -> None:
        write_batch(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/{name}")

    lines = lines.dropDuplicates(LINE_KEY).checkpoint(eager=True)
    arrivals = lines.select(*DELIVERY).distinct().checkpoint(eager=True)
    files = arrivals.select("file_name").distinct()
    seen = earlier("deliveries").select(*DELIVERY).distinct().join(files, "file_name", "left_semi").checkpoint(eager=True)
    continued = arrivals.join(seen, DELIVERY, "left_semi")
    if not continued.isEmpty():  # lines that an earlier part of the delivery held are counted already
        held = earlier("delivered_lines").join(continued, DELIVERY, "left_semi")
        lines = lines.join(held, LINE_KEY, "left_anti")
    write("delivered_lines", lines.select(*LINE_KEY))
    write("deliveries", arrivals)

    last = seen.groupBy("file_name").agg(F.max("arrived_at").alias("last"))
    current = arrivals.groupBy("file_name").agg(F.max("arrived_at").alias("new")).join(last, "file_name", "left")
    current = current.select("file_name", "last", F.greatest("new", "last").alias("arrived_at")).checkpoint(eager=True)

    valid = valid_rows(parse_records(record_lines(lines.join(current, DELIVERY, "left_semi")), "arrived_at"))
    months = valid.select(*DELIVERY, "country", "competition", F.year("start_time").alias("year"), F.month("start_time").alias("month"))
    write("file_counts", months.groupBy(*DELIVERY, *MONTH).agg(F.count(F.lit(1)).alias("matches")))
    gained = spark.read.schema(TABLES["file_counts"]).parquet(f"{root}/file_counts").where(F.col("batch_id") == batch_id)
    replaced = current.where("last < arrived_at").select("file_name", F.col("last").alias("arrived_at"))
    lost = earlier("file_counts").join(replaced, DELIVERY, "left_semi").withColumn("matches", -F.col("matches"))

    change = gained.select(*MONTH, "matches").unionByName(lost.select(*MONTH, "matches")).groupBy(*MONTH).agg(F.sum("matches").alias("change"))
    totals = change.where("change <> 0").join(_totals(earlier("month_counts")), MONTH, "left")
    write("month_counts", totals.select(*MONTH, (F.coalesce("matches", F.lit(0)) + F.col("change")).alias("matches")))


def month_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts: country, competition, year, month and matches, without months that have none left."""
    return _totals(spark.read.schema(TABLES["month_counts"]).parquet(f"{root}/month_counts")).where("matches > 0")


def run_month_counts(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Bring the counts under ``root`` up to date with the deliveries that have landed, and return them.

    A later delivery of a file takes the place of what its earlier one added.
    """
    checkpoint_root(spark)
    for name, schema in TABLES.items():
        create_if_missing(spark, f"{root}/{name}", schema)
    run_available(delivery_stream(spark, landing, files_per_trigger), lambda lines, batch_id: count_batch(root, lines, batch_id), checkpoint)
    return month_counts(spark, root)
