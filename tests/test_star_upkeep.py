"""Keeping a stored star right: replays, daily refreshes, repairs, rebuilds and loads from folders.

All clubs, matches and files are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from pitchstar.operators import quality
from pitchstar.operators.repair import repair
from pitchstar.plans import loads
from pitchstar.schemas import COMPETITIONS, EVENTS, MATCH_FILES, RESULT_PAGES, STAGING, TEAMS
from pitchstar.session import new_work_folder
from pitchstar.sources import warehouse
from pitchstar.sources.warehouse import Star

KEY = ["start_time", "competition", "country", "home", "away"]
NOON = dt.datetime(2022, 1, 3, 12, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _star(spark):
    star = Star(spark, new_work_folder(spark, "test-upkeep"))
    star.create()
    return star


def _staged(spark, *matches):
    return spark.createDataFrame([("Norland", "Cup", "12:00", h, a, "20220103") for h, a in matches], STAGING)


def _tables(star):
    return [_rows(t) for t in (star.competitions(), star.teams(), star.times(), star.batches())]


def test_replay_of_an_older_batch_changes_nothing(spark):
    star = _star(spark)
    first = _staged(spark, ("A", "B"), ("B", "A"))
    loads.apply_batch(star, first, 1)
    loads.apply_batch(star, _staged(spark, ("C", "D")), 2)
    before = _tables(star)
    loads.apply_batch(star, first, 1)
    assert _tables(star) == before


def test_replay_that_outgrew_its_ids_is_refused(spark):
    star = _star(spark)
    loads.apply_batch(star, _staged(spark, ("A", "B")), 1)
    loads.apply_batch(star, _staged(spark, ("C", "D")), 2)
    try:
        loads.apply_batch(star, _staged(spark, ("A", "B"), ("B", "A")), 1)
    except ValueError as refused:
        assert "no longer fits" in str(refused)
    else:
        raise AssertionError("two facts cannot take one id")


def _page(day, *rows):
    trs = "".join(
        f'<tr data-dt="{day.day},{day.month},{day.year},15,00"><td><span>15:00</span><a>{h} - {a}</a></td></tr>' for h, a in rows
    )
    return f"<table><tbody><tr><td><a>Norland: Cup</a></td></tr>\n{trs}</tbody></table>"


def test_daily_refresh_adds_only_what_is_missing(spark):
    star = _star(spark)
    day = dt.date(2022, 1, 3)

    def fetched(hour, *rows):
        return (day, "u1", 200, _page(day, *rows), dt.datetime(2022, 1, 4, hour))

    early = spark.createDataFrame([fetched(1, ("A", "B"), ("A", "B"))], RESULT_PAGES)
    fuller = spark.createDataFrame([fetched(1, ("A", "B")), fetched(2, ("A", "B"), ("A", "B"), ("C", "D"))], RESULT_PAGES)
    assert loads.daily_refresh(star, early, "2022-01-03", "2022-01-03").count() == 0
    assert loads.daily_refresh(star, early, "2022-01-01", "2022-01-05").count() == 2
    silent = spark.read.parquet(star.path("reports/days_without_page"))
    assert _rows(silent) == [(dt.date(2022, 1, d),) for d in (1, 2, 4)]
    before = _tables(star)
    assert loads.daily_refresh(star, early, "2022-01-01", "2022-01-05").count() == 0
    assert _tables(star) == before
    added = loads.daily_refresh(star, fuller, "2022-01-01", "2022-01-05")
    assert [(r["event_id"], r["home"], r["away"]) for r in added.collect()] == [(2, "C", "D")]


def test_repair_merges_ids_and_sets_broken_facts_aside(spark):
    competitions = spark.createDataFrame([(1, "Cup", "N", None), (2, "Cup", "N", None)], COMPETITIONS)
    teams = spark.createDataFrame([(1, "A", "N", None), (2, "B", "N", None), (3, "A", "N", None)], TEAMS)
    facts = [(5, 1, 2, 1), (4, 3, 2, 2), (6, 1, 3, 1), (7, 9, 2, 1), (8, 1, 2, 9), (9, 2, 1, 1)]
    events = spark.createDataFrame([(e, NOON, h, a, c) for e, h, a, c in facts], EVENTS)
    star = _star(spark)
    kept = repair(events, competitions, teams, star)
    assert _rows(kept) == [(4, NOON, 1, 2, 1), (9, NOON, 2, 1, 1)]
    table = lambda name: spark.read.parquet(star.path(name))
    assert _rows(table("merged_ids")) == [("competitions", 2, 1), ("teams", 3, 1)]
    assert _rows(table("broken_facts").select("event_id", "reason")) == [
        (6, "self_match"), (7, "no_home_team"), (8, "no_competition"),
    ]
    assert _rows(table("dropped_replays").select("event_id", "kept_event_id")) == [(5, 4)]
    again = _star(spark)
    assert _rows(repair(star.events(), star.competitions(), star.teams(), again)) == _rows(kept)


def test_repaired_snapshot_passes_the_checks(spark, data_dir):
    folder = f"{data_dir}/odd"
    stored = (warehouse.matches(spark, folder), warehouse.competitions(spark, folder), warehouse.teams(spark, folder))
    star = _star(spark)
    events = repair(*stored, star)
    lost = [spark.read.parquet(star.path(t)).count() for t in ("broken_facts", "dropped_replays")]
    assert events.count() + sum(lost) == stored[0].count()
    assert quality.natural_key_duplicates(star.competitions(), star.teams()).count() == 0
    assert quality.orphan_matches(events, star.competitions(), star.teams()).count() == 0
    assert quality.self_matches(events).count() == 0
    assert quality.replayed_matches(events).count() == 0


def _delivery(name, hour, *records):
    lines = ["h", *records]
    return [(name, i, line, dt.datetime(2022, 1, 4, hour)) for i, line in enumerate(lines, 1)]


def test_rebuild_leaves_nothing_of_the_earlier_star(spark):
    location = new_work_folder(spark, "test-rebuild")
    old = spark.createDataFrame(_delivery("20220103_01.csv", 1, "Norland,Cup,12:00,A,B,20220103"), MATCH_FILES)
    new = spark.createDataFrame(_delivery("20220103_01.csv", 1, "Norland,Cup,12:00,C,D,20220103"), MATCH_FILES)
    assert loads.historical_load(spark, old, location).count() == 1
    star = warehouse.Star(spark, location)
    loads.apply_batch(star, star.staged_rows(), 7)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        loads.rebuild_star(spark, new, location)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    for table in ("competitions", "teams", "times", "events", "staging"):
        assert "A" not in str(spark.read.parquet(f"{location}/{table}").collect())
    assert spark.read.parquet(f"{location}/events").count() == 1
    assert _rows(star.teams().select("team_id", "name")) == [(0, "C"), (1, "D")]
    assert _rows(star.named_events().select("event_id", "home")) == [(0, "C")]
    assert loads.rebuild_star(spark, new.limit(0), location).count() == 0
    assert spark.read.parquet(f"{location}/teams").count() == 0


def _write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_page_folder(spark, tmp_path):
    day = dt.date(2022, 1, 3)
    _write(tmp_path, "page_2022-01-03_1.html", _page(day, ("A", "B")))
    _write(tmp_path, "sub/20220103.html", _page(day, ("C", "D")))
    _write(tmp_path, "undated.html", _page(day, ("E", "F")))
    _write(tmp_path, "broken-2022-01-03.html", _page(day, ("G", "H")).replace("</tr>", "", 1))
    star = _star(spark)
    staged = loads.page_folder_ingest(star, str(tmp_path))
    assert _rows(staged) == [("Norland", "Cup", "15:00", h, a, "20220103") for h, a in (("A", "B"), ("C", "D"))]
    rejected = spark.read.parquet(star.path("reports/rejections")).select("reason")
    assert _rows(rejected) == [("no_date",), ("unbalanced_tr",)]


def test_days_outside_the_asked_range_are_skipped_by_the_scan(spark, tmp_path):
    """Made-up facts of two years; the day bounds reach the Parquet reader, whose statistics then skip files."""
    import contextlib
    import io

    star = Star(spark, str(tmp_path / "star"))
    star.create()
    times = [dt.datetime(2019, 5, 4, 15), dt.datetime(2020, 5, 4, 0), dt.datetime(2020, 5, 4, 23, 59), dt.datetime(2020, 5, 5)]
    star.write_events(spark.createDataFrame([(k, at, 1, 2, 1) for k, at in enumerate(times)], EVENTS), 0)
    day = star.events(first=dt.date(2020, 5, 4), last=dt.date(2020, 5, 4))
    assert sorted(r["event_id"] for r in day.collect()) == [1, 2]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        day.explain("formatted")
    assert "GreaterThanOrEqual(start_day,2020-05-04)" in plan.getvalue()
