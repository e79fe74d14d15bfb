"""From raw documents to packed training sequences, in five stages.

1. quality rules: documents outside the usual range of their language and source go.
2. line dedup: lines that repeat an earlier line go.
3. n-gram Jaccard join: one document of each group of near copies stays.
4. benchmark decontamination: documents that hold a test item go.
5. packing: what is left becomes sequences of at most 2048 token ids.

Each stage is a function of (spark, docs, folder). ``folder`` holds the tables
``documents`` and ``benchmark`` as ``<name>.parquet``. All stages but the last
return the columns of ``docs``. ``run`` stores each stage's result under the
session's checkpoint folder and reads it again for the next, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchstar.llm import decontamination, line_dedup, near_duplicates, packing, quality
from pitchstar.session import new_work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the adaptive quality rules."""
    return quality.keep_good(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents that consist of them; n_chars follows the text."""
    kept = line_dedup.without_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontamination.without_contaminated(docs, benchmark)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into sequences; one row per piece, with its ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", unique_lines),
    ("n-gram Jaccard join", unique_documents),
    ("benchmark decontamination", no_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the stored sequences."""
    work = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
