"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``match_files``, ``result_pages``, ``wh_competitions``,
``wh_teams``, ``wh_matches``, ``tv_log`` and ``name_labels`` as Parquet. Every job reads whole tables and
returns a DataFrame; jobs that build or change a star write it to a new
folder under the session's checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchstar.functions.kickoff import parse_kickoff, valid_rows, with_validation
from pitchstar.operators import (
    aliases,
    analytics,
    broadcasts,
    estimates,
    graph,
    history,
    page_layout,
    page_reports,
    quality,
    repair,
    resolver,
    star,
    trends,
    volume,
)
from pitchstar.plans import deliveries, loads
from pitchstar.schemas import STAGING_COLUMNS
from pitchstar.session import new_work_folder, stored
from pitchstar.sources import csv_files, pages, warehouse
from pitchstar.sources.warehouse import Star


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.read_table(spark, folder, "match_files")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.read_table(spark, folder, "result_pages")


def _stored(spark: SparkSession, folder: str):
    return (
        warehouse.matches(spark, folder),
        warehouse.competitions(spark, folder),
        warehouse.teams(spark, folder),
    )


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return csv_files.staged_rows(_files(spark, folder))


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid extracted page rows (with url and start_time): the increment's batch."""
    return valid_rows(pages.extract_matches(_pages(spark, folder)))


# Analytics over the stored star.


def wide_matches(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.wide_matches(*_stored(spark, folder))


def matches_in_month(spark: SparkSession, folder: str, name: str = "Champions League", year: int = 2021, month: int = 5) -> DataFrame:
    return analytics.matches_in_month(*_stored(spark, folder), name, year, month)


def day_listing(spark: SparkSession, folder: str, day: str = "2019-05-04") -> DataFrame:
    return analytics.day_listing(*_stored(spark, folder), day)


def team_fixtures(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    return analytics.team_fixtures(*_stored(spark, folder), name)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.head_to_head(warehouse.matches(spark, folder))


def competition_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.competition_month_counts(warehouse.matches(spark, folder), warehouse.competitions(spark, folder))


def kickoff_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.kickoff_profile(warehouse.matches(spark, folder))


def busiest_competitions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.busiest_competitions(warehouse.matches(spark, folder), warehouse.competitions(spark, folder))


def team_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.team_activity_span(warehouse.matches(spark, folder))


def concurrent_matches(spark: SparkSession, folder: str, duration: int = 120) -> DataFrame:
    return analytics.concurrent_matches(warehouse.matches(spark, folder), duration)


def competition_team_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.competition_team_counts(warehouse.matches(spark, folder))


def team_rest_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.team_rest_days(warehouse.matches(spark, folder))


def competition_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.competition_seasons(warehouse.matches(spark, folder), warehouse.competitions(spark, folder))


def rolling_week_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_week_counts(warehouse.matches(spark, folder))


def match_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.match_days(warehouse.matches(spark, folder))


def match_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.match_date_bounds(warehouse.matches(spark, folder))


def missing_match_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.missing_match_days(warehouse.matches(spark, folder))


def times_dim(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.times_dim(warehouse.matches(spark, folder))


def distinct_teams_approx(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.distinct_teams_approx(warehouse.matches(spark, folder))


def kickoff_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.kickoff_quantiles_approx(warehouse.matches(spark, folder))


def team_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.team_components(warehouse.matches(spark, folder))


def team_alias_model(spark: SparkSession, folder: str) -> DataFrame:
    return aliases.team_alias_model(warehouse.teams(spark, folder), warehouse.matches(spark, folder))


def volume_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.volume_anomaly_days(warehouse.matches(spark, folder))


def match_volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_work_folder(spark, 'volume')}/summaries"
    volume.add_matches(path, *_stored(spark, folder))
    return volume.volume_cube(spark, path)


def feed_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return trends.change_points(warehouse.matches(spark, folder))


# Checks of the stored star.


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.warehouse_audit(*_stored(spark, folder))


def natural_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.natural_key_duplicates(warehouse.competitions(spark, folder), warehouse.teams(spark, folder))


def orphan_matches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_matches(*_stored(spark, folder))


def self_matches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.self_matches(warehouse.matches(spark, folder))


def replayed_matches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.replayed_matches(warehouse.matches(spark, folder))


def team_double_booking(spark: SparkSession, folder: str) -> DataFrame:
    return quality.team_double_booking(warehouse.matches(spark, folder))


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.team_name_variants(warehouse.teams(spark, folder))


def multi_heading_teams(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multi_heading_teams(warehouse.teams(spark, folder))


# Daily CSV files.


def csv_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return csv_files.malformed_lines(_files(spark, folder))


def staging_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    s = with_validation(_staged(spark, folder)).where(F.col("reason").isNotNull())
    return s.select("file_name", "line_no", *STAGING_COLUMNS, "reason")


def kickoff_parse(spark: SparkSession, folder: str) -> DataFrame:
    s = _staged(spark, folder)
    return s.select("file_name", "line_no", "date", "time", parse_kickoff(F.col("date"), F.col("time")).alias("start_time"))


def file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.file_deliveries(_files(spark, folder))


def late_files(spark: SparkSession, folder: str, max_days: int = 2) -> DataFrame:
    return deliveries.late_files(_files(spark, folder), max_days)


def late_match_rows(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.late_match_rows(_staged(spark, folder))


def star_as_known_at(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return history.listing_spans(_files(spark, folder), as_of)


def staging_count(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.staging_count(_files(spark, folder))


def duplicate_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = _staged(spark, folder)
    return s.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def competitions_dim(spark: SparkSession, folder: str) -> DataFrame:
    return star.competitions_dim(_staged(spark, folder))


def teams_dim(spark: SparkSession, folder: str) -> DataFrame:
    return star.teams_dim(_staged(spark, folder))


def participants(spark: SparkSession, folder: str) -> DataFrame:
    return star.participants(_staged(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str, next_id: int = 0) -> DataFrame:
    keys = star.team_keys(valid_rows(_staged(spark, folder)))
    return star.surrogate_keys(keys, "team_id", next_id)


def events_fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.events_fact(_staged(spark, folder), warehouse.competitions(spark, folder), warehouse.teams(spark, folder))


# Saved results pages.


def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_scan(_pages(spark, folder))


def extract_matches(spark: SparkSession, folder: str) -> DataFrame:
    return pages.extract_matches(_pages(spark, folder))


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    return page_reports.fetch_failures(_pages(spark, folder))


def page_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return pages.rejected_pages(pages.page_scan(_pages(spark, folder)))


def page_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return page_reports.page_blocks(_pages(spark, folder))


def dropped_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    return page_reports.dropped_page_rows(_pages(spark, folder))


def truncated_labels(spark: SparkSession, folder: str) -> DataFrame:
    return page_reports.truncated_labels(_pages(spark, folder))


def page_layout_changes(spark: SparkSession, folder: str) -> DataFrame:
    return page_layout.layout_changes(_pages(spark, folder))


def page_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    return page_reports.page_day_counts(_pages(spark, folder))


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return page_reports.page_quarantine(_pages(spark, folder))


def refetch_differences(spark: SparkSession, folder: str) -> DataFrame:
    return page_reports.refetch_differences(_pages(spark, folder))


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Expected first-page url of every day between the first and last fetched day, with its fetches.

    The base address is the part before the query string of the fetched
    urls (the smallest one when there are several).
    """
    rp = _pages(spark, folder)
    bounds = rp.agg(
        F.min("page_date").alias("lo"),
        F.max("page_date").alias("hi"),
        F.min(F.regexp_extract("url", r"^([^?]*)", 1)).alias("base"),
    )
    span = F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi")).otherwise(F.array().cast("array<date>"))
    days = bounds.select("base", F.explode(span).alias("page_date"))
    return pages.manifest_coverage(pages.page_manifest(days, F.col("base")), rp)


# The page batch against the stored star.


def new_competitions(spark: SparkSession, folder: str) -> DataFrame:
    keys = star.competition_keys(_batch(spark, folder))
    return loads.unseen(keys, warehouse.competitions(spark, folder), ["name", "country"])


def new_teams(spark: SparkSession, folder: str) -> DataFrame:
    keys = star.team_keys(_batch(spark, folder))
    return loads.unseen(keys, warehouse.teams(spark, folder), ["name", "country"])


def new_kickoff_times(spark: SparkSession, folder: str) -> DataFrame:
    return star.new_kickoff_times(_batch(spark, folder), warehouse.matches(spark, folder))


def competition_lookup(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    out = star.with_competition_id(b, warehouse.competitions(spark, folder))
    return out.select("url", *STAGING_COLUMNS, "competition_id")


def team_role_lookup(spark: SparkSession, folder: str) -> DataFrame:
    out = star.with_team_ids(_batch(spark, folder), warehouse.teams(spark, folder))
    return out.select("url", *STAGING_COLUMNS, "home_id", "away_id")


# Loads that write a star.


def historical_load(spark: SparkSession, folder: str) -> DataFrame:
    return loads.historical_load(spark, _files(spark, folder), new_work_folder(spark, "history"))


def truncate_staging(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, new_work_folder(spark, "staging"))
    s.create()
    s.append("staging", _staged(spark, folder).select(*STAGING_COLUMNS))
    return loads.truncate_staging(s)


def staging_append(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, new_work_folder(spark, "staging"))
    s.create()
    s.append("staging", _staged(spark, folder).select(*STAGING_COLUMNS))
    s.append("staging", pages.extract_matches(_pages(spark, folder)).select(*STAGING_COLUMNS))
    return s.staging()


def page_ingest(spark: SparkSession, folder: str, first: str = "2021-10-01", last: str = "2022-09-30") -> DataFrame:
    s = Star(spark, new_work_folder(spark, "pages"))
    s.create()
    reports = loads.page_ingest(s, _pages(spark, folder), first, last)
    for name in ("reconciliation", "fetch_failures", "rejections"):
        reports[name].write.mode("overwrite").parquet(f"{s.root}/reports/{name}")
    return reports["staging"]


def import_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, new_work_folder(spark, "pages"))
    s.create()
    rp = _pages(spark, folder)
    bounds = rp.agg(F.min("page_date").alias("lo"), F.max("page_date").alias("hi")).first()
    if bounds["lo"] is None:
        return loads.page_ingest(s, rp, "1970-01-01", "1969-12-31")["reconciliation"]
    return loads.page_ingest(s, rp, str(bounds["lo"]), str(bounds["hi"]))["reconciliation"]


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    return loads.incremental_load(spark, folder, _pages(spark, folder), new_work_folder(spark, "increment"))


def replay_increment(spark: SparkSession, folder: str) -> DataFrame:
    return loads.replay_increment(spark, folder, _pages(spark, folder), new_work_folder(spark, "replay"))


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    events, _ = loads.end_to_end_refresh(spark, _files(spark, folder), _pages(spark, folder), new_work_folder(spark, "refresh"))
    return events


def load_equivalence_check(spark: SparkSession, folder: str, cutoff: str = "20180101") -> DataFrame:
    return loads.load_equivalence_check(spark, _files(spark, folder), new_work_folder(spark, "equivalence"), cutoff)


def file_correction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.file_correction_upsert(spark, _files(spark, folder), new_work_folder(spark, "corrections"))


def daily_refresh(spark: SparkSession, folder: str, start: str = "2021-10-01", as_of: str | None = None) -> DataFrame:
    s = Star(spark, new_work_folder(spark, "daily"), folder)
    s.create()
    return loads.daily_refresh(s, _pages(spark, folder), start, as_of)


def star_repair(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, new_work_folder(spark, "repair"))
    s.create()
    return repair.repair(*_stored(spark, folder), s)


# Broadcast logs.


def _log(spark: SparkSession, folder: str):
    log, labels = (warehouse.read_table(spark, folder, name) for name in ("tv_log", "name_labels"))
    return log, labels, warehouse.teams(spark, folder), warehouse.matches(spark, folder)


def tv_log_matches(spark: SparkSession, folder: str) -> DataFrame:
    return broadcasts.live_matches(*_log(spark, folder))


def broadcast_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return broadcasts.repeated_matches(*_log(spark, folder))


def channel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return broadcasts.match_coverage(*_log(spark, folder))


def spelling_resolver(spark: SparkSession, folder: str) -> DataFrame:
    resolved = resolver.resolve_spellings(resolver.learn_spellings(*_log(spark, folder)))
    return resolved.select("channel", "spelling", "team_id")


def spelling_resolver_score(spark: SparkSession, folder: str) -> DataFrame:
    log, labels, teams, events = _log(spark, folder)
    resolved = resolver.resolve_spellings(resolver.learn_spellings(log, labels, teams, events))
    return resolver.held_out_score(resolved, labels, teams)


def learned_alternative_names(spark: SparkSession, folder: str) -> DataFrame:
    tables = _log(spark, folder)
    return resolver.with_alternative_names(tables[2], resolver.learn_spellings(*tables))


def tv_log_recognition(spark: SparkSession, folder: str) -> DataFrame:
    log, labels, teams, events = _log(spark, folder)
    return resolver.recognise(log, events, resolver.learn_spellings(log, labels, teams, events))


def tv_log_recognition_score(spark: SparkSession, folder: str) -> DataFrame:
    log, labels, teams, events = tables = _log(spark, folder)
    recognised = resolver.recognise(log, events, resolver.learn_spellings(*tables))
    named = broadcasts.logged_pairings(*tables)
    live = stored(broadcasts.live_matches(*tables, named), f"{new_work_folder(spark, 'live')}/matches")
    return resolver.recognition_score(recognised, live, broadcasts.repeated_matches(*tables, live, named), log, events)
