"""Saved results pages: choosing the usable fetch and extracting match rows.

A page is one ``table`` with one ``tbody`` per (country, competition). Its
first link reads ``Country: Competition``; each further ``tr`` is a match
whose ``data-dt`` attribute starts with the day, month and year of play, whose
first ``span`` holds the kick-off and whose first link reads ``Home - Away``.

Extraction is a flat-map on the executors with built-in regular-expression
functions: pages are never shuffled after the pick of the usable fetch, and
the only Python step is entity decoding of three short strings per row,
batched through Arrow. All three are decoded in one step, so that a task keeps
one Python process and not one for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pitchstar.functions.kickoff import parse_date

COMMENT = r"(?s)<!--.*?-->"
BLOCK = r"(?s)<tbody\b.*?</tbody>"
ROW = r"(?s)<tr\b.*?</tr>"
FIRST_LINK = r"(?s)<a\b[^>]*>(.*?)</a>"
FIRST_SPAN = r"(?s)<span\b[^>]*>(.*?)</span>"
DATA_DT = r"""data-dt\s*=\s*(?:"([^"]*)"|'([^']*)')"""
TAG = r"<[^>]*>"


@pandas_udf(StringType())
def decode_entities(s):
    """Decode HTML character references (named, decimal and hex) in a batch of strings."""
    import html

    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def usable(pages: DataFrame) -> DataFrame:
    """Fetches that count as a usable page: status 200 with a body."""
    return pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())


def page_scan(result_pages: DataFrame) -> DataFrame:
    """For each url its latest usable fetch (page_date, fetched_at, html).

    The latest fetch time per url is a grouped maximum over the small
    (url, fetched_at) columns, computed partially before the shuffle; only the
    chosen fetches carry their bodies onward. A url fetched very often is
    therefore never sorted in one task.
    """
    ok = usable(result_pages).select("url", "page_date", "fetched_at", "html")
    latest = ok.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return ok.join(latest, ["url", "fetched_at"], "left_semi").dropDuplicates(["url", "fetched_at"]).select(
        "url", "page_date", "fetched_at", "html"
    )


# DuckDB statement of page_scan over a result_pages view, used to test it.
PAGE_SCAN_SQL = """
WITH ok AS (
    SELECT url, page_date, fetched_at, html FROM result_pages
    WHERE status_code = 200 AND html IS NOT NULL
),
latest AS (SELECT url, max(fetched_at) AS fetched_at FROM ok GROUP BY url)
SELECT DISTINCT ok.url, ok.page_date, ok.fetched_at, ok.html
FROM ok JOIN latest ON ok.url = latest.url AND ok.fetched_at = latest.fetched_at
"""


def pages_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Saved HTML files below ``folder`` as usable fetches: one page per file, its path as url.

    ``page_date`` is the last yyyy-MM-dd or yyyyMMdd in the file's name, NULL if there is none.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    digits = F.regexp_replace(
        F.regexp_extract("_metadata.file_name", r"^.*(?<![0-9])([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})(?![0-9])", 1), "-", ""
    )
    return files.select(
        parse_date(digits).alias("page_date"),
        F.col("_metadata.file_path").alias("url"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("html"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
    )


def strip_comments(html: Column) -> Column:
    return F.regexp_replace(html, COMMENT, "")


def count_of(text: Column, literal: str) -> Column:
    """Occurrences of a literal (regex-safe) substring."""
    return (F.size(F.split(text, literal, -1)) - 1).cast("int")


def rejection_reason(html: Column) -> Column:
    """'nested_table', 'unbalanced_tr' or NULL for a comment-free page body."""
    blocks = F.regexp_extract_all(html, F.lit(BLOCK), 0)
    nested = F.exists(blocks, lambda b: b.contains("<table"))
    return F.when(nested, F.lit("nested_table")).when(
        count_of(html, "<tr") != count_of(html, "</tr>"), F.lit("unbalanced_tr")
    )


def with_rejection(pages: DataFrame) -> DataFrame:
    """Strip comments and add ``reason`` (NULL for pages that can be extracted)."""
    return pages.withColumn("html", strip_comments(F.col("html"))).withColumn(
        "reason", rejection_reason(F.col("html"))
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    return with_rejection(pages).where(F.col("reason").isNotNull()).select(
        "url", "page_date", "fetched_at", "reason"
    )


def inner_text(markup: Column, pattern: str) -> Column:
    """Raw text of the first element matched by ``pattern``: tags removed, not decoded, NULL if absent."""
    inner = F.regexp_extract(markup, pattern, 1)
    has = markup.rlike(pattern)
    return F.when(has, F.regexp_replace(inner, TAG, ""))


def piece(text: Column, sep: str, i: int) -> Column:
    """Piece ``i`` of ``text`` split on a literal separator; NULL when absent or empty."""
    return F.nullif(F.get(F.split(text, sep, -1), i), F.lit(""))


def n_pieces(text: Column, sep: str) -> Column:
    return F.when(text.isNotNull(), F.size(F.split(text, sep, -1))).cast("int")


def with_heading_parts(df: DataFrame) -> DataFrame:
    """Add the country and competition that a decoded ``heading`` names."""
    return df.withColumn("country", piece(F.col("heading"), ": ", 0)).withColumn(
        "competition", piece(F.col("heading"), ": ", 1)
    )


def blocks(pages: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """One row per tbody of each page, with decoded heading and the block's rows.

    Expects ``url``, ``page_date`` and ``html``; other columns are carried.
    """
    return with_heading_parts(raw_blocks(pages, keep_rejected).withColumn("heading", decode_entities("heading")))


def raw_blocks(pages: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """As :func:`blocks`, with the heading not yet decoded or split."""
    df = with_rejection(pages)
    if not keep_rejected:
        df = df.where(F.col("reason").isNull())
    df = df.select(
        *[c for c in df.columns if c != "html"],
        F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(BLOCK), 0)).alias("block_pos", "block"),
    )
    return (
        df.withColumn("block_no", (F.col("block_pos") + 1).cast("int"))
        .withColumn("heading", inner_text(F.col("block"), FIRST_LINK))
        .withColumn("_trs", F.regexp_extract_all(F.col("block"), F.lit(ROW), 0))
        .withColumn("rows", F.slice("_trs", F.lit(2), F.size("_trs")))
        .withColumn("day_prefix", F.date_format(F.col("page_date"), "d,M,yyyy,"))
        .drop("block_pos", "block", "_trs")
    )


def data_dt(row: Column) -> Column:
    """The row's data-dt attribute value without quotes, NULL when absent."""
    v = F.coalesce(
        F.nullif(F.regexp_extract(row, DATA_DT, 1), F.lit("")),
        F.nullif(F.regexp_extract(row, DATA_DT, 2), F.lit("")),
    )
    return F.when(row.rlike(DATA_DT), F.coalesce(v, F.lit("")))


def is_same_day(row: Column, day_prefix: Column) -> Column:
    """Same-day rule: no 'js-newdate' and a data-dt value starting with 'D,M,YYYY,'."""
    return ~row.contains("js-newdate") & F.coalesce(data_dt(row).startswith(day_prefix), F.lit(False))


def block_rows(block_df: DataFrame) -> DataFrame:
    """One row per tr after the heading row, with ``row_pos`` (1-based) and ``kept``."""
    df = block_df.select(
        *[c for c in block_df.columns if c != "rows"],
        F.posexplode(F.col("rows")).alias("row_pos", "row"),
    )
    return df.withColumn("row_pos", (F.col("row_pos") + 1).cast("int")).withColumn(
        "kept", is_same_day(F.col("row"), F.col("day_prefix"))
    )


def kept_rows(pages: DataFrame) -> DataFrame:
    """Same-day match rows of extractable pages, with decoded time and link text."""
    rows = block_rows(raw_blocks(pages)).where("kept")
    texts = {"heading": F.col("heading"), "time": inner_text(F.col("row"), FIRST_SPAN), "link_text": inner_text(F.col("row"), FIRST_LINK)}
    decoded = rows.withColumns({name: decode_entities(text) for name, text in texts.items()})
    return with_heading_parts(decoded).withColumn("time", F.nullif("time", F.lit("")))


def extract_from(pages: DataFrame, carry: tuple = ()) -> DataFrame:
    """Staging-shaped match rows (with url) of the given fetches; one row per kept tr."""
    rows = kept_rows(pages)
    return rows.select(
        *carry,
        "url",
        "country",
        "competition",
        "time",
        piece(F.col("link_text"), " - ", 0).alias("home"),
        piece(F.col("link_text"), " - ", 1).alias("away"),
        F.date_format(F.col("page_date"), "yyyyMMdd").alias("date"),
    )


def extract_matches(result_pages: DataFrame) -> DataFrame:
    """Match rows of every url's usable page."""
    return extract_from(page_scan(result_pages))


def page_manifest(days: DataFrame, base_url: Column, page: int = 1) -> DataFrame:
    """Expected results-page url of each day in ``days`` (a ``page_date`` column).

    The url carries the year, the zero-padded month and day and a page
    number as query parameters after ``base_url``.
    """
    d = F.col("page_date")
    url = F.format_string(
        "%s?year=%s&month=%s&day=%s&page=%d",
        base_url,
        F.date_format(d, "yyyy"),
        F.date_format(d, "MM"),
        F.date_format(d, "dd"),
        F.lit(page),
    )
    return days.select("page_date", url.alias("url"))


def manifest_coverage(manifest: DataFrame, result_pages: DataFrame) -> DataFrame:
    """Per expected url: fetches made, usable ones and the latest status (NULL when never fetched)."""
    ok = (F.col("status_code") == 200) & F.col("html").isNotNull()
    per_url = result_pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(ok, 1)).alias("usable"),
        F.max_by("status_code", "fetched_at").alias("latest_status"),
    )
    return manifest.join(per_url, "url", "left").select(
        "page_date",
        "url",
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        F.coalesce("usable", F.lit(0)).cast("long").alias("usable"),
        F.col("latest_status").cast("int"),
    )
