"""Loading the star: history from CSV files, increments from pages, replays and corrections.

Parquet has no multi-table transaction and no ``MERGE``, so every load is
built to be safe to repeat with one writer:

1. new competitions and teams are found with an anti-join against the stored
   dimension and appended, so a second run appends nothing;
2. the dimensions are read again from storage and the batch's valid rows are
   looked up (smallest id per natural key) and numbered from the batch's own
   first id, which the small ``id_marks`` table keeps for replays;
3. the facts are written into their own ``batch_id`` partition with dynamic
   partition overwrite, so rewriting the batch replaces only itself, and the
   batch's id mark is written beside them;
4. kick-off times not yet in ``times`` are appended (again an anti-join).

Invalid rows go to the ``quarantine`` table of the batch with their reason.
Nothing is collected to the driver except single counts and ids.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchstar.functions.kickoff import with_validation
from pitchstar.operators.keys import dense_index, next_id_after
from pitchstar.operators.star import (
    competition_keys,
    dimension,
    keyed_facts,
    team_keys,
)
from pitchstar.functions.calendar import calendar_parts, date_spine_between
from pitchstar.schemas import STAGING_COLUMNS
from pitchstar.session import checkpoint_root, new_work_folder, stored
from pitchstar.sources import csv_files, pages
from pitchstar.sources.warehouse import Star


def unseen(keys: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``keys`` (distinct) whose ``cols`` occur nowhere in ``stored``.

    The stored table may be far larger than the batch, so it is first reduced
    to the batch's keys it contains (a semi-join that streams the stored side
    and builds on the batch side), and only that small result is anti-joined.
    """
    seen = stored.select(*cols).join(keys.select(*cols), cols, "left_semi").distinct()
    return keys.join(seen, cols, "left_anti")


def grow_dimensions(star: Star, valid: DataFrame) -> None:
    """Append the batch's competitions and teams that the star lacks, numbered above the stored ids."""
    folder = new_work_folder(star.spark, "keys")
    for keys, name, id_col in [
        (competition_keys(valid), "competitions", "competition_id"),
        (team_keys(valid), "teams", "team_id"),
    ]:
        known = star.competitions() if name == "competitions" else star.teams()
        # Stored, because ``unseen`` reads the keys twice: the batch itself is then read once.
        keys = stored(keys, f"{folder}/{name}")
        # Materialised once, then numbered and appended to the table it was
        # computed from without reading that table again.
        fresh = unseen(keys, known, ["name", "country"]).checkpoint(eager=True)
        if fresh.isEmpty():  # as in most increments
            continue
        star.append(name, dimension(fresh, id_col, next_id_after(known, id_col)))


def grow_times(star: Star, valid: DataFrame, first: datetime, last: datetime) -> None:
    """Append the batch's kick-off times that ``times`` lacks, with their calendar parts.

    The stored times are first limited to the batch's own range, ``first`` to
    ``last``, a literal filter that reaches the scan, so an increment does not
    compare against the whole history.
    """
    batch_times = stored(valid.select("start_time").distinct(), f"{new_work_folder(star.spark, 'keys')}/times")
    known = star.times().where(F.col("start_time").between(_ntz_literal(first), _ntz_literal(last)))
    new_times = unseen(batch_times, known, ["start_time"]).select("start_time", *calendar_parts(F.col("start_time")))
    star.append("times", new_times)


def _ntz_literal(value) -> Column:
    """A wall-clock timestamp value as a TIMESTAMP_NTZ literal, with no time zone applied."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))


def apply_batch(star: Star, staged: DataFrame, batch_id: int) -> DataFrame:
    """Apply staged rows as batch ``batch_id``; returns the batch's facts with names.

    ``staged`` is read and validated once. The checked rows are stored, and
    each later step reads only the columns that it needs. The columns
    ``file_name`` and ``line_no``, if any, are kept for quarantined rows.

    Safe to repeat with the same ``batch_id``, also after later batches: the
    second run appends no dimension or time row and rewrites the batch's facts
    with the same ids.
    """
    path = f"{new_work_folder(star.spark, 'checked')}/rows"
    ok, seen = F.col("reason").isNull(), Observation("checked")
    kickoff = F.when(ok, F.col("start_time"))
    totals = F.count_if(ok).alias("n"), F.min(kickoff).alias("first"), F.max(kickoff).alias("last")
    with_validation(staged).observe(seen, *totals).write.parquet(path)
    checked, found = star.spark.read.parquet(path), seen.get
    valid = checked.where(ok).select("start_time", *STAGING_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).drop("start_time")
    star.write_batch("quarantine", bad.withColumn("batch_id", F.lit(batch_id).cast("long")))

    grow_dimensions(star, valid)
    start = star.first_event_id(batch_id, found["n"])
    facts = keyed_facts(valid, star.competitions(), star.teams()).select(
        "start_time", "home_id", "away_id", "competition_id"
    )
    # Numbered in a total order of the fact columns (ties are identical rows), so a
    # rewrite of the batch gives every row the same id again.
    order = ["start_time", "competition_id", "home_id", "away_id"]
    numbered = dense_index(facts, "event_id", start, order=order)
    star.write_events(numbered, batch_id)
    star.mark_batch(batch_id, start)
    if found["n"]:
        grow_times(star, valid, found["first"], found["last"])
    return star.named_events(star.batches().where(F.col("batch_id") == batch_id).drop("batch_id"))


def stage_csv(star: Star, lines: DataFrame) -> DataFrame:
    """Write the records among ``lines`` to emptied staging; returns the malformed lines with a reason.

    The record lines are checkpointed, so the raw lines are scanned and
    shuffled once for both staging and the report.
    """
    checkpoint_root(star.spark)
    truncate_staging(star)
    records = csv_files.record_lines(lines).checkpoint(eager=True)
    star.append("staging", csv_files.parse_records(records))
    return csv_files.with_malformed_reason(csv_files.malformed_of(records))


def load_lines(star: Star, lines: DataFrame) -> DataFrame:
    """Load the chosen lines of daily CSV files into an empty star as batch 0; returns the named facts.

    Malformed lines are written to ``malformed``, invalid records to
    ``quarantine``, both with their file, line number and reason.
    """
    stage_csv(star, lines).write.mode("overwrite").parquet(star.path("malformed"))
    return apply_batch(star, star.staged_rows(), 0)


def historical_load(spark: SparkSession, match_files: DataFrame, root: str, current: bool = False) -> DataFrame:
    """Create an empty star under ``root`` and load the current content of every daily CSV file.

    ``current`` says that ``match_files`` holds nothing else, being the result of ``current_lines``.
    """
    star = Star(spark, root)
    star.create()
    return load_lines(star, match_files if current else csv_files.current_lines(match_files))


def csv_folder_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Create an empty star under ``root`` and load every CSV file below ``folder``, at any depth."""
    star = Star(spark, root)
    star.create()
    return load_lines(star, csv_files.lines_of_folder(spark, folder))


def rebuild_star(spark: SparkSession, match_files: DataFrame, location: str) -> DataFrame:
    """Replace the star at ``location``, if any, by one built anew from the CSV history.

    Its tables are first overwritten with empty ones, so no row of the earlier
    star is left, however it was written there. A run that fails is started
    again from the beginning.
    """
    star = Star(spark, location)
    star.create(replace=True)
    load_lines(star, csv_files.current_lines(match_files))
    return star.named_events()


def truncate_staging(star: Star) -> DataFrame:
    """Remove every staged row, keeping the table and its six-column schema."""
    empty = star.spark.createDataFrame([], star.staged_rows().schema)
    empty.write.mode("overwrite").parquet(star.path("staging"))
    return star.staging()


def page_ingest(star: Star, result_pages: DataFrame, first: str, last: str) -> dict:
    """Empty staging, append the matches of the pages of [first, last] and reconcile.

    Returns the reports as DataFrames: ``staging``, ``reconciliation``
    (source_rows, loaded_rows, missing_rows), ``fetch_failures`` and
    ``rejections``. The extracted rows are counted while they are written
    (``observe``), so the pages are parsed once.
    """
    from pitchstar.operators import page_reports

    truncate_staging(star)
    in_range = result_pages.where(F.col("page_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    extracted = pages.extract_matches(in_range).select(*STAGING_COLUMNS)
    obs = Observation("extracted")
    star.append("staging", extracted.observe(obs, F.count(F.lit(1)).alias("rows")))
    source_rows = int(obs.get.get("rows", 0))
    staging = star.staging()
    reconciliation = staging.agg(F.count(F.lit(1)).alias("loaded_rows")).select(
        F.lit(source_rows).cast("long").alias("source_rows"),
        F.col("loaded_rows").cast("long"),
        (F.lit(source_rows) - F.col("loaded_rows")).cast("long").alias("missing_rows"),
    )
    return {
        "staging": staging,
        "reconciliation": reconciliation,
        "fetch_failures": page_reports.fetch_failures(result_pages, first, last),
        "rejections": pages.rejected_pages(pages.page_scan(in_range)),
    }


def page_folder_ingest(star: Star, folder: str) -> DataFrame:
    """Empty staging, then append the matches of the HTML files below ``folder``; returns staging.

    ``reports/rejections`` lists the files that were not extracted, with the
    reason: markup too broken, or no date in the file's name (``no_date``).
    """
    truncate_staging(star)
    saved = pages.pages_of_folder(star.spark, folder)
    dated = saved.where(F.col("page_date").isNotNull())
    star.append("staging", pages.extract_from(dated).select(*STAGING_COLUMNS))
    undated = saved.where(F.col("page_date").isNull()).select(
        "url", "page_date", "fetched_at", F.lit("no_date").alias("reason")
    )
    pages.rejected_pages(dated).unionByName(undated).write.parquet(star.path("reports/rejections"))
    return star.staging()


def daily_refresh(star: Star, result_pages: DataFrame, start: str = "2021-10-01", as_of: str | None = None) -> DataFrame:
    """Append the page matches from ``start`` to the day before ``as_of`` (today) that the star lacks.

    A match listed n times in the pages and stored m times gives n - m new
    facts, so running again, or on a fuller refetch, adds only what is
    missing. Returns the appended facts with their names. Invalid rows go to
    ``quarantine``; ``reports/days_without_page`` lists the days of the range
    that have no usable page.
    """
    checkpoint_root(star.spark)
    batch_id = star.next_batch_id()
    first = F.to_date(F.lit(start))
    last = F.date_sub(F.to_date(F.lit(as_of)) if as_of else F.current_date(), 1)
    in_range = pages.page_scan(result_pages).where(F.col("page_date").between(first, last))
    staged = with_validation(pages.extract_from(in_range).select(*STAGING_COLUMNS)).checkpoint(eager=True)

    # One row per match, written as its first spelling of date and time, with how often it is listed.
    key = ["start_time", "competition", "country", "home", "away"]
    listed = staged.where(F.col("reason").isNull()).groupBy(*key).agg(
        F.min("time").alias("time"), F.min("date").alias("date"), F.count(F.lit(1)).alias("_listed")
    )
    # Facts of an unfinished earlier try carry this batch's id and are written anew.
    days = listed.agg(F.to_date(F.min("start_time")), F.to_date(F.max("start_time"))).first()
    facts = star.events(batch_id, *days).join(listed.select("start_time").distinct(), "start_time", "left_semi")
    stored = natural_multiset(star.named_events(facts))
    lacking = listed.join(stored, key, "left").withColumn("_lacking", F.col("_listed") - F.coalesce("n", F.lit(0)))
    missing = lacking.where("_lacking > 0").select(
        *STAGING_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_lacking").cast("int"))).alias("_copy")
    )
    invalid = staged.where(F.col("reason").isNotNull())
    batch = missing.select(*STAGING_COLUMNS).unionByName(invalid.select(*STAGING_COLUMNS)).checkpoint(eager=True)

    days = date_spine_between(star.spark.range(1).select(first.alias("lo"), last.alias("hi")), "lo", "hi", "page_date")
    covered = pages.usable(result_pages).select("page_date").distinct()
    uncovered = days.join(covered, "page_date", "left_anti")
    uncovered.write.mode("overwrite").parquet(star.path("reports/days_without_page"))
    return apply_batch(star, batch, batch_id)


def incremental_load(spark: SparkSession, snapshot: str, result_pages: DataFrame, root: str, batch_id: int = 1) -> DataFrame:
    """Apply the matches of all pages to a stored snapshot; writes only under ``root``."""
    star = Star(spark, root, snapshot)
    star.create()
    star.append("staging", pages.extract_matches(result_pages).select(*STAGING_COLUMNS))
    return apply_batch(star, star.staging(), batch_id)


def table_counts(star: Star) -> DataFrame:
    """Row count of each of the four star tables."""
    parts = [
        star.competitions().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("competitions").alias("tbl"), "n_rows"),
        star.teams().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("teams").alias("tbl"), "n_rows"),
        star.events().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("events").alias("tbl"), "n_rows"),
        star.times().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("times").alias("tbl"), "n_rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tbl", F.col("n_rows").cast("long"))


def replay_increment(spark: SparkSession, snapshot: str, result_pages: DataFrame, root: str, batch_id: int = 1) -> DataFrame:
    """Apply one page batch twice under the same batch id; returns the table row counts."""
    star = Star(spark, root, snapshot)
    star.create()
    star.append("staging", pages.extract_matches(result_pages).select(*STAGING_COLUMNS))
    staged = star.staging()
    apply_batch(star, staged, batch_id)
    apply_batch(star, staged, batch_id)
    return table_counts(star)


def end_to_end_refresh(spark: SparkSession, match_files: DataFrame, result_pages: DataFrame, root: str) -> tuple:
    """History from CSV, then the page increment on top, then the checks.

    Returns (named events, reports) where reports holds reconciliation,
    fetch failures, rejected pages and missing match days as DataFrames,
    each also written under ``root/reports``.
    """
    from pitchstar.operators.analytics import missing_match_days

    historical_load(spark, match_files, root)
    star = Star(spark, root)
    bounds = result_pages.agg(F.min("page_date").alias("lo"), F.max("page_date").alias("hi")).first()
    first = str(bounds["lo"]) if bounds["lo"] else "1970-01-01"
    last = str(bounds["hi"]) if bounds["hi"] else "1969-12-31"
    reports = page_ingest(star, result_pages, first, last)
    apply_batch(star, star.staging(), 1)
    reports = {k: v for k, v in reports.items() if k != "staging"}
    # The days are read twice, the facts once.
    days = star.events().select(F.to_date("start_time").alias("start_time")).distinct()
    reports["missing_match_days"] = missing_match_days(stored(days, f"{new_work_folder(spark, 'days')}/match-days"))
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{star.root}/reports/{name}")
    return star.named_events(), reports


def natural_multiset(named: DataFrame) -> DataFrame:
    """Count per (start_time, competition, country, home, away) of named facts."""
    return named.groupBy("start_time", "competition", "country", "home", "away").agg(F.count(F.lit(1)).alias("n"))


def load_equivalence_check(spark: SparkSession, match_files: DataFrame, root: str, cutoff: str = "20180101") -> DataFrame:
    """Compare history-then-increment with one full load; rows only where the counts differ."""
    from pitchstar.functions.calendar import file_day

    cut = F.to_date(F.lit(cutoff), "yyyyMMdd")
    # Which delivery of a file counts does not depend on other files, so it is found once for all three loads.
    lines = stored(csv_files.current_lines(match_files), f"{root}/lines")
    # The day is read from each file's name once, not for each of its lines.
    names = stored(lines.select("file_name").distinct(), f"{root}/file-names")
    before = names.where(file_day(F.col("file_name")) < cut)
    early, late = (lines.join(before, "file_name", how) for how in ("left_semi", "left_anti"))
    historical_load(spark, early, f"{root}/a", current=True)
    star_a = Star(spark, f"{root}/a")
    apply_batch(star_a, csv_files.staged_rows(late, current=True).checkpoint(eager=True), 1)
    a = natural_multiset(star_a.named_events()).withColumnRenamed("n", "n_a")
    b = natural_multiset(historical_load(spark, lines, f"{root}/b", current=True)).withColumnRenamed("n", "n_b")
    key = ["start_time", "competition", "country", "home", "away"]
    joined = a.join(b, key, "full")
    return joined.select(
        *key, F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"), F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b")
    ).where(F.col("n_a") != F.col("n_b"))
