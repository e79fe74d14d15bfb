"""Ready-to-run jobs over a folder of tables, each as ``job(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text) and ``pages`` (page_id, url) as ``<name>.parquet``. Jobs that
tokenize take the folder of the vocabulary files, by default that of the
environment variable ``TOKENIZER_DIR``. Results are digests: ids, counts and
checksums that can be compared between runs without storing texts again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchstar.llm import (
    decontamination,
    id_blocks,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    repeats,
    secrets,
    source_mix,
    url_filter,
)
from pitchstar.session import new_work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Write all documents as compressed id planes, read them back, and return a checksum per document."""
    files = new_work_folder(spark, "token-ids")
    id_blocks.write_ids(_table(spark, folder, "documents"), files, _vocabulary("word_bpe_49k.json", vocabularies), end_id=2)
    return id_blocks.read_ids(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of their spans, and all spans."""
    basic = ("assign", "access", "hex")

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
        )

    def count(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(*basic))), 256)
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, basic), digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids; one row per piece with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json", vocabularies), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the adaptive quality rules for every document."""
    return quality.quality_verdicts(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its words found and the runs they lie in."""
    found = decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "item_words", "covered_words", "tiles")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return url_filter.url_verdicts(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in 400-byte strings found elsewhere, and a digest of the rest."""
    kept = repeats.without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return kept.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group, number of links and number of copies of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that keeps a line: its text without repeated lines, as a digest, and how many went."""
    kept = line_dedup.without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_removed", F.sha2("text", 256).alias("text_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the sources' target weights; how many words the mix takes of each document."""
    return source_mix.words_taken(source_mix.mix(_table(spark, folder, "documents")))
