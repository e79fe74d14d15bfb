"""Saved results-page fetches as a stream.

Fetches land as Parquet files with the ``result_pages`` columns. Two jobs
read them:

- :func:`run_page_staging` extracts each url once, at its first usable fetch
  (status 200 with a body), and appends the matches to staging; later usable
  fetches of that url are reported as refetches, other fetches as failures,
  and pages too broken to extract as rejections;
- :func:`run_page_status` keeps per results day the number of fetches, usable
  and failed ones. It is a plain streaming aggregation: Spark keeps the
  running counts in its checkpointed state store and emits, per
  micro-batch, the days whose counts changed (update mode), so a fetch that
  arrives days late updates its day's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pitchstar.schemas import RESULT_PAGES, STAGING, STAGING_COLUMNS
from pitchstar.session import checkpoint_root
from pitchstar.sources import pages
from pitchstar.streaming.files import FILES_PER_BATCH, run_available
from pitchstar.streaming.ledger import FirstArrivalLedger, create_if_missing, write_batch

BATCH = StructField("batch_id", LongType(), False)
STAGED = StructType(STAGING.fields + [BATCH])
FETCH_REPORT = StructType(
    [
        StructField("url", StringType(), False),
        StructField("page_date", DateType(), False),
        StructField("fetched_at", TimestampNTZType(), False),
        StructField("status_code", IntegerType(), False),
        StructField("reason", StringType(), False),
        BATCH,
    ]
)
DAY_STATUS = StructType(
    [
        StructField("page_date", DateType(), False),
        StructField("fetches", LongType(), False),
        StructField("ok", LongType(), False),
        StructField("failed", LongType(), False),
        BATCH,
    ]
)


def fetch_stream(spark: SparkSession, landing: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming DataFrame of fetches landed under ``landing`` (one folder level below)."""
    return (
        spark.readStream.schema(RESULT_PAGES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{landing.rstrip('/')}/*")
    )


def _report(df: DataFrame, reason, batch_id: int) -> DataFrame:
    return df.select(
        "url", "page_date", "fetched_at", "status_code", reason.alias("reason"), F.lit(batch_id).cast("long").alias("batch_id")
    )


def run_page_staging(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Append the matches of each url's first usable fetch to ``root/staging``; returns staging.

    ``root/fetch_reports`` holds one row per fetch that was not loaded, with
    reason ``failed`` (status other than 200 or no body), ``refetch`` (a
    later usable fetch of a url already extracted) or the page's rejection
    reason (markup too broken to extract).
    """
    checkpoint_root(spark)
    ledger = FirstArrivalLedger(spark, f"{root}/first_fetches", "url", "fetched_at", TimestampNTZType())
    staging_path, report_path = f"{root}/staging", f"{root}/fetch_reports"
    create_if_missing(spark, staging_path, STAGED)
    create_if_missing(spark, report_path, FETCH_REPORT)

    def handle(fetches: DataFrame, batch_id: int) -> None:
        fetches = fetches.dropDuplicates(["url", "fetched_at"])
        ok = pages.usable(fetches)
        recorded = ledger.record(ok, batch_id)
        first = ok.join(recorded.where("first").select("url", "fetched_at"), ["url", "fetched_at"], "left_semi")
        first = first.checkpoint(eager=True)
        refetched = ok.join(recorded.where(~F.col("first")).select("url", "fetched_at"), ["url", "fetched_at"], "left_semi")
        failed = fetches.where(~((F.col("status_code") == 200) & F.col("html").isNotNull()))
        rejected = pages.with_rejection(first).where(F.col("reason").isNotNull())
        reports = (
            _report(failed, F.lit("failed"), batch_id)
            .unionByName(_report(refetched, F.lit("refetch"), batch_id))
            .unionByName(_report(rejected, F.col("reason"), batch_id))
        )
        write_batch(reports, report_path)
        extracted = pages.extract_from(first).select(*STAGING_COLUMNS)
        write_batch(extracted.withColumn("batch_id", F.lit(batch_id).cast("long")), staging_path)

    run_available(fetch_stream(spark, landing, files_per_trigger), handle, checkpoint)
    return spark.read.schema(STAGED).parquet(staging_path).select(*STAGING_COLUMNS)


def fetch_reports(spark: SparkSession, root: str) -> DataFrame:
    """Failed fetches, ignored refetches and rejected pages recorded by :func:`run_page_staging`, each once."""
    stored = spark.read.schema(FETCH_REPORT).parquet(f"{root}/fetch_reports")
    return stored.dropDuplicates(["url", "fetched_at"]).select(
        "url", "fetched_at", "page_date", "status_code", "reason"
    )


def run_page_status(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Per results day: fetches, usable ones (200 with a body) and the others."""
    path = f"{root}/day_status"
    create_if_missing(spark, path, DAY_STATUS)
    usable = (F.col("status_code") == 200) & F.col("html").isNotNull()
    running = (
        fetch_stream(spark, landing, files_per_trigger)
        .groupBy("page_date")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count(F.when(usable, 1)).alias("ok"),
            F.count(F.when(~usable, 1)).alias("failed"),
        )
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.withColumn("batch_id", F.lit(batch_id).cast("long")), path)

    query = (
        running.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The latest emitted row of each day holds its running totals.
    versions = spark.read.schema(DAY_STATUS).parquet(path)
    latest = versions.groupBy("page_date").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, ["page_date", "batch_id"], "left_semi").select(
        "page_date", *[F.col(c).cast("long").alias(c) for c in ["fetches", "ok", "failed"]]
    )
