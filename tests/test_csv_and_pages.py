"""CSV record parsing, validation and page extraction on small made-up inputs with odd rows.

File names, team names, urls and page bodies below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from pitchstar.functions.kickoff import with_validation
from pitchstar.plans import deliveries
from pitchstar.schemas import MATCH_FILES, RESULT_PAGES, STAGING_COLUMNS
from pitchstar.sources import csv_files, pages

T = dt.datetime(2020, 3, 2, 6, 0)
NAME = "history/2020/20200301_01.csv"
LINES = [
    "﻿Country,Competition,Time,Home,Away,Date",
    "England,Premier League,15:00,Alpha,Beta,20200301",
    '"England","Cup, Final",9:30,"The ""R"" Club",Gamma,20200301',
    "England,Premier League,24:00,Delta,Epsilon,20200301",
    "England,Premier League,Postp.,Delta,Epsilon,20200301",
    "England,Premier League,15:00,,Epsilon,20200301",
    'England,Premier League,15:00,"",Epsilon,20200301',
    "England,Premier League,15:00,Delta,Epsilon,20200230",
    "England,Premier League,15:00,Delta,Epsilon,2020-03-01",
    "England,Premier League,15:00",
    "England,Premier League,15:00,Delta,Epsilon,20200301,extra",
    'England,Premier League,"15:00,Delta,Epsilon,20200301',
    "England,Premier League,15:00 ,Zeta ,Eta,20200301",
    "",
]


def _files(spark, rows):
    return spark.createDataFrame(rows, MATCH_FILES)


def _delivery(lines, at=T, name=NAME):
    return [(name, i + 1, line, at) for i, line in enumerate(lines)]


def test_records_bind_by_position_and_keep_odd_fields(spark):
    staged = csv_files.staged_rows(_files(spark, _delivery(LINES)))
    rows = {r["line_no"]: tuple(r[c] for c in STAGING_COLUMNS) for r in staged.collect()}
    assert set(rows) == {2, 3, 4, 5, 6, 7, 8, 9, 13}
    assert rows[2] == ("England", "Premier League", "15:00", "Alpha", "Beta", "20200301")
    assert rows[3] == ("England", "Cup, Final", "9:30", 'The "R" Club', "Gamma", "20200301")
    assert rows[6][3] is None and rows[7][3] is None
    assert rows[13] == ("England", "Premier League", "15:00 ", "Zeta ", "Eta", "20200301")


def test_malformed_lines_are_reported_with_their_field_count(spark):
    bad = csv_files.malformed_lines(_files(spark, _delivery(LINES)))
    assert sorted((r["line_no"], r["n_fields"]) for r in bad.collect()) == [(10, 3), (11, 7), (12, None)]


def test_validation_reasons_and_kickoff(spark):
    staged = csv_files.staged_rows(_files(spark, _delivery(LINES)))
    out = {r["line_no"]: (r["reason"], r["start_time"]) for r in with_validation(staged).collect()}
    assert out[2] == (None, dt.datetime(2020, 3, 1, 15, 0))
    assert out[3] == (None, dt.datetime(2020, 3, 1, 9, 30))
    assert out[4][0] == "bad_time" and out[4][1] is None
    assert out[5][0] == "bad_time"
    assert out[6][0] == "null_home" and out[7][0] == "null_home"
    assert out[8][0] == "bad_date" and out[9][0] == "bad_date"
    assert out[13][0] == "bad_time"


def test_current_content_is_the_latest_delivery(spark):
    later = T + dt.timedelta(days=1)
    rows = _delivery(LINES[:3]) + _delivery(LINES[:2], at=later) + _delivery(LINES[:2], at=later)
    staged = csv_files.staged_rows(_files(spark, rows))
    assert [r["line_no"] for r in staged.collect()] == [2]


def test_control_totals(spark):
    totals = deliveries.staging_count(_files(spark, _delivery(LINES))).collect()[0]
    assert (totals["staged_rows"], totals["valid_rows"], totals["malformed_lines"]) == (9, 2, 3)


def test_late_files(spark):
    rows = _delivery(LINES[:2], at=dt.datetime(2020, 3, 2, 6)) + _delivery(
        LINES[:2], at=dt.datetime(2020, 3, 20, 6), name="history/2020/20200305_01.csv"
    )
    late = deliveries.late_files(_files(spark, rows), 2).collect()
    assert [(r["file_name"], r["days_late"]) for r in late] == [("history/2020/20200305_01.csv", 15)]


DAY = dt.date(2021, 10, 2)
URL = "https://results.invalid/?year=2021&month=10&day=02&page=1"


def _row(dt_value, time, link, quote='"', extra=""):
    return f"<tr {extra} data-dt={quote}{dt_value}{quote}><td><span>{time}</span></td><td><a href='#'>{link}</a></td></tr>"


def _block(heading, rows):
    return f"<tbody><tr><th><a href='#'>{heading}</a></th></tr>{''.join(rows)}</tbody>"


BODY = (
    "<html><body><table>"
    + _block(
        "Xland: First League",
        [
            _row("2,10,2021,15,00", "15:00", "<strong>North &amp; Co</strong> - South"),
            _row("2,10,2021,17,30", "17:30", "Caf&eacute; - Bj&#248;rn", quote="'"),
            "<!-- " + _row("2,10,2021,19,00", "19:00", "Hidden - Row") + " -->",
            _row("3,10,2021", "", "Next day", extra="class='js-newdate'"),
            _row("3,10,2021,12,00", "12:00", "Tomorrow - Side"),
            _row("2,10,2021,20,00", "20:00", "Left - Right - Extra"),
            _row("2,10,2021,21,00", "21:00", "Solo vs Other"),
        ],
    )
    + _block("Yland: Cup: Group A", [_row("2,10,2021,18,00", "18:00", "One - Two")])
    + _block("Zland: League", [_row("12,10,2021,18,00", "18:00", "Wrong - Day")])
    + "</table></body></html>"
)
NESTED = "<table><tbody><tr><td><a>Xland: A</a></td></tr><tr><td><table><tr></tr></table></td></tr></tbody></table>"


def _pages(spark):
    f = dt.datetime(2021, 10, 3, 6, 0)
    rows = [
        (DAY, URL, 503, None, f),
        (DAY, URL, 200, BODY.replace(_row("2,10,2021,21,00", "21:00", "Solo vs Other"), ""), f + dt.timedelta(hours=1)),
        (DAY, URL, 200, BODY, f + dt.timedelta(hours=2)),
        (DAY, URL.replace("page=1", "page=2"), 200, NESTED, f),
        (DAY, URL.replace("page=1", "page=3"), 404, None, f),
    ]
    return spark.createDataFrame(rows, RESULT_PAGES)


def test_page_scan_takes_latest_usable_fetch(spark):
    scan = pages.page_scan(_pages(spark)).collect()
    assert sorted((r["url"][-6:], r["fetched_at"].hour) for r in scan) == [("page=1", 8), ("page=2", 6)]


def test_extract_matches_applies_same_day_rule_and_decodes(spark):
    got = sorted(tuple(r[c] for c in STAGING_COLUMNS) for r in pages.extract_matches(_pages(spark)).collect())
    assert got == sorted(
        [
            ("Xland", "First League", "15:00", "North & Co", "South", "20211002"),
            ("Xland", "First League", "17:30", "Café", "Bjørn", "20211002"),
            ("Xland", "First League", "20:00", "Left", "Right", "20211002"),
            ("Xland", "First League", "21:00", "Solo vs Other", None, "20211002"),
            ("Yland", "Cup", "18:00", "One", "Two", "20211002"),
        ]
    )


def test_correction_upsert_keeps_only_the_latest_of_many_deliveries(spark, tmp_path):
    from pitchstar.sources.warehouse import Star

    other = "history/2020/20200302_01.csv"
    head = "Country,Competition,Time,Home,Away,Date"
    first = [head, "England,Premier League,15:00,Alpha,Beta,20200301", "England,Premier League,17:00,Gamma,Delta,20200301"]
    middle = [head, "England,Premier League,15:00,Alpha,Mu,20200301"]
    last = [head, "England,Premier League,15:00,Alpha,Beta,20200301", "England,Premier League,15:00,Alpha,Beta,20200301"]
    rows = (
        _delivery(first, T)
        + _delivery(first, T)[1:2]
        + _delivery(middle, T + dt.timedelta(days=1))
        + _delivery(last, T + dt.timedelta(days=2))
        + _delivery([head, "Spain,Liga,20:00,Nu,Xi,20200302"], T + dt.timedelta(days=1), other)
    )
    root = str(tmp_path / "star")
    got = deliveries.file_correction_upsert(spark, _files(spark, rows), root)
    facts = sorted((r["home"], r["away"], r["start_time"].hour) for r in got.collect())
    assert facts == [("Alpha", "Beta", 15), ("Alpha", "Beta", 15), ("Nu", "Xi", 20)]
    star = Star(spark, root)
    teams = {r["name"]: r["team_id"] for r in star.teams().collect()}
    # Dimensions only grow: teams of superseded deliveries stay, each under one id.
    assert sorted(teams) == ["Alpha", "Beta", "Delta", "Gamma", "Mu", "Nu", "Xi"]
    assert star.teams().count() == 7
    ids = {(r["home"], r["home_id"]) for r in got.collect()}
    assert ids == {("Alpha", teams["Alpha"]), ("Nu", teams["Nu"])}


def test_corrections_reach_an_existing_star(spark, tmp_path):
    """Made-up deliveries: a correction on a later day replaces its file's facts only, and keeps all other ids."""
    from pitchstar.sources.warehouse import Star

    head, other = "Country,Competition,Time,Home,Away,Date", "history/2020/20200302_01.csv"
    day_one = _delivery([head, "England,Cup,15:00,Alpha,Beta,20200301"], T) + _delivery(
        [head, "Spain,Liga,20:00,Nu,Xi,20200302"], T, other
    )
    root = str(tmp_path / "star")
    before = {r["home"]: r for r in deliveries.file_correction_upsert(spark, _files(spark, day_one), root).collect()}
    again = deliveries.file_correction_upsert(spark, _files(spark, day_one), root)
    assert {r["home"]: r for r in again.collect()} == before

    corrected = _delivery([head, "England,Cup,16:00,Alpha,Beta,20200301"], T + dt.timedelta(days=1))
    deliveries.file_correction_upsert(spark, _files(spark, corrected), root)
    after = {r["home"]: r for r in Star(spark, root).named_events().collect()}
    assert after["Nu"] == before["Nu"]
    assert (after["Alpha"]["start_time"].hour, after["Alpha"]["home_id"]) == (16, before["Alpha"]["home_id"])

    emptied = _delivery([head], T + dt.timedelta(days=2))
    left = deliveries.file_correction_upsert(spark, _files(spark, day_one + corrected + emptied), root)
    assert [r["home"] for r in left.collect()] == ["Nu"]


def test_very_long_quoted_fields_are_parsed_or_reported(spark):
    from pitchstar.sources import csv_files

    # Made-up lines: a long quoted name, one of doubled quotes, and one that never closes.
    names = ['"' + "x" * 200_000 + '"', '"' + '""' * 100_000 + '"', '"' + "y" * 200_000]
    rows = [("f.csv", 1, "a,b,c,d,e,f")] + [("f.csv", k, f"Land,Cup,12:00,{name},Away,20200101") for k, name in enumerate(names, 2)]
    files = spark.createDataFrame(rows, "file_name string, line_no int, line string").selectExpr("*", "timestamp_ntz '2020-01-02' AS arrived_at")
    assert sorted(len(r["home"]) for r in csv_files.staged_rows(files).collect() if r["away"] == "Away") == [100_000, 200_000]


def test_fixtures_of_an_empty_star(spark, data_dir):
    from pitchstar.operators import analytics
    from pitchstar.sources import warehouse

    folder = f"{data_dir}/odd"
    star = [warehouse.matches(spark, folder).limit(0), warehouse.competitions(spark, folder), warehouse.teams(spark, folder)]
    assert analytics.team_fixtures(*star, None).count() == 0
