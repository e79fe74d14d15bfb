"""Daily CSV deliveries: current file content, staged records and malformed lines.

The raw input is one row per delivered line: ``(file_name, line_no, line,
arrived_at)``. A file may be delivered more than once; only its latest
delivery is its current content. Each line other than the header (line 1)
and empty lines is one CSV record, parsed JVM-side with ``from_csv`` against a
fixed six-string schema and bound to the staging columns by position; header
names are never looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchstar.schemas import STAGING_COLUMNS
from pitchstar.session import checkpoint_root

# Parser options: comma separator, double-quote quoting with doubled quotes as
# escapes, empty fields (quoted or not) read as NULL, nothing trimmed.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
STAGING_DDL = ", ".join(f"`{c}` STRING" for c in STAGING_COLUMNS)

# A quoted run of a CSV field. A doubled quote ends one run and starts the next, so no
# length of field makes the pattern recurse.
QUOTED_FIELD = r'"[^"]*"'


def distinct_deliveries(match_files: DataFrame) -> DataFrame:
    """Raw lines with exact repeated rows (copies of one delivery) removed."""
    return match_files.select("file_name", "line_no", "line", "arrived_at").dropDuplicates(
        ["file_name", "arrived_at", "line_no"]
    )


def current_lines(match_files: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, one row per (file_name, line_no).

    The latest arrival per file is a grouped maximum, which Spark computes
    partially in every map task, so a file holding a large share of all lines
    never has to fit one task. Its one-row-per-file result is semi-joined back
    (broadcast by AQE while it is small) and copies of a delivery are dropped.
    """
    lines = match_files.select("file_name", "line_no", "line", "arrived_at")
    latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    return lines.join(latest, ["file_name", "arrived_at"], "left_semi").dropDuplicates(
        ["file_name", "arrived_at", "line_no"]
    )


def numbered_lines(text: DataFrame) -> DataFrame:
    """Number the lines of text files: (file_name, line_no, line) of a frame read by the text source.

    Spark may cut a large file into blocks. The lines of a block follow each
    other in one task, so a line's number is its place in the block plus the
    lines of the file's earlier blocks; only the per-block counts are summed.
    """
    lines = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
    ).checkpoint(eager=True)
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("_place") - F.col("_first") + F.col("_before") + 1
    return lines.join(blocks, ["file_name", "_block"]).select("file_name", number.cast("int").alias("line_no"), "line")


def lines_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered lines of every file below ``folder``, at any depth; lines end at line feeds only."""
    checkpoint_root(spark)
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    return numbered_lines(reader.text(folder))


def field_count(line: Column) -> Column:
    """Number of CSV fields of a line, counting quoted commas as text; NULL if a quote never closes."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "Q")
    return F.when(~unquoted.contains('"'), F.size(F.split(unquoted, ",", -1))).cast("int")


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that are records: not the header and not empty; adds ``n_fields``."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != "")).withColumn(
        "n_fields", field_count(F.col("line"))
    )


def parse_records(records: DataFrame, *keep: str) -> DataFrame:
    """Bind six-field records to the staging columns by position; ``keep`` names further columns to take along.

    The parsed record is unpacked with ``inline``. Picked from it one by one,
    the fields would be put into every later condition on them, and the line
    parsed again for each, even for rows that a join is about to drop.
    """
    parsed = F.from_csv(F.col("line"), STAGING_DDL, CSV_OPTIONS)
    return records.where(F.col("n_fields") == 6).select("file_name", "line_no", *keep, F.inline(F.array(parsed)))


def staged_rows(match_files: DataFrame, current: bool = False) -> DataFrame:
    """Current content of every daily file as untyped staging rows with file and line.

    ``current`` says that ``match_files`` holds nothing else, being the result of :func:`current_lines`.
    """
    return parse_records(record_lines(match_files if current else current_lines(match_files)))


def staged_rows_of(lines: DataFrame) -> DataFrame:
    """Staging rows of already-chosen delivery lines (for increments and streams)."""
    return parse_records(record_lines(lines))


def malformed_of(records: DataFrame) -> DataFrame:
    """Record lines (from :func:`record_lines`) that do not hold exactly six fields."""
    return records.where(F.col("n_fields").isNull() | (F.col("n_fields") != 6)).select(
        "file_name", "line_no", "line", "n_fields"
    )


def with_malformed_reason(malformed: DataFrame) -> DataFrame:
    """Add why a line is no record: ``unclosed_quote`` or ``field_count``."""
    return malformed.withColumn(
        "reason", F.when(F.col("n_fields").isNull(), F.lit("unclosed_quote")).otherwise(F.lit("field_count"))
    )


def malformed_lines(match_files: DataFrame) -> DataFrame:
    """Record lines of the current files that do not hold exactly six fields."""
    return malformed_of(record_lines(current_lines(match_files)))
