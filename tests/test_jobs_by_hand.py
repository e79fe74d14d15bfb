"""Ready-to-run jobs over a small folder of made-up tables, with answers written by hand."""

import datetime as dt

import pytest
from pitchstar.plans import jobs
from pitchstar.schemas import COMPETITIONS, EVENTS, MATCH_FILES, RESULT_PAGES, TEAMS
from pitchstar.session import new_work_folder

DAY = dt.date(2022, 1, 3)
KICKOFF = dt.datetime(2022, 1, 3, 15, 0)
ROW = "Norland,Cup,15:00,A,B,20220103"
PAGE = """<table><tbody><tr><td><a>Norland: Cup</a></td></tr>
<tr data-dt="3,1,2022,15,00"><td><span>15:00</span><a>A - B</a></td></tr>
<tr data-dt="3,1,2022,16,00"><td><span>16:00</span><a>A - New</a></td></tr>
<tr data-dt="3,1,2022,17,00"><td><span>Postp.</span><a>B - A</a></td></tr></tbody>
<tbody><tr><td><a>Norland: League</a></td></tr>
<tr data-dt="3,1,2022,15,00"><td><span>15:00</span><a>B - A</a></td></tr></tbody></table>"""


def _tables(lines, fetches, competitions, teams, events):
    return {
        "match_files": (lines, MATCH_FILES),
        "result_pages": (fetches, RESULT_PAGES),
        "wh_competitions": (competitions, COMPETITIONS),
        "wh_teams": (teams, TEAMS),
        "wh_matches": (events, EVENTS),
    }


def _stored(spark, tables):
    folder = new_work_folder(spark, "test-tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    at = dt.datetime(2022, 1, 5)
    lines = ["h", ROW, ROW, "Norland,Cup,15:00,B,A,20220102", "Norland,Cup,25:00,A,B,20220103"]
    return _stored(
        spark,
        _tables(
            [("x/20220103_01.csv", i, line, at) for i, line in enumerate(lines, 1)],
            [(DAY, "u1", 200, PAGE, at), (DAY, "u2", 200, PAGE.replace("</tr>", "", 1), at), (DAY, "u3", 503, None, at)],
            [(1, "Cup", "Norland", None)],
            [(1, "A", "Norland", None), (2, "B", "Norland", None), (3, " b", "Norland", None)],
            [(1, KICKOFF, 1, 2, 1)],
        ),
    )


@pytest.fixture(scope="module")
def empty(spark):
    return _stored(spark, _tables([], [], [], [], []))


STAGED = ("Norland", "Cup", "15:00", "A", "B", "20220103")
EXPECTED = {
    "team_name_variants": [("Norland", "b", [" b", "B"], [2, 3])],
    "late_match_rows": [("x/20220103_01.csv", 4, DAY, dt.date(2022, 1, 2), 1)],
    "duplicate_staged_rows": [(*STAGED, 2)],
    "competitions_dim": [(0, "Cup", "Norland", None)],
    "teams_dim": [(0, "A", "Norland", None), (1, "B", "Norland", None)],
    "participants": [("A", "Norland", 2, 1), ("B", "Norland", 1, 2)],
    "page_quarantine": [("u1", "Norland", "Cup", "Postp.", "B", "A", "20220103", "bad_time")],
    "new_competitions": [("League", "Norland")],
    "new_teams": [("New", "Norland")],
    "new_kickoff_times": [(dt.datetime(2022, 1, 3, 16, 0), 16, 3, 1, 1, 2022, 1)],
    "competition_lookup": [("u1", *STAGED, 1), ("u1", "Norland", "Cup", "16:00", "A", "New", "20220103", 1)],
    "team_role_lookup": [("u1", *STAGED, 1, 2), ("u1", "Norland", "League", "15:00", "B", "A", "20220103", 2, 1)],
    "truncate_staging": [],
    "import_reconciliation": [(4, 4, 0)],
}


def _rows(df):
    return sorted(tuple(sorted(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, folder, empty, name):
    job = getattr(jobs, name)
    assert _rows(job(spark, folder)) == sorted(EXPECTED[name])
    nothing = [(0, 0, 0)] if name == "import_reconciliation" else []
    assert _rows(job(spark, empty)) == nothing


def test_staging_and_refresh(spark, folder, empty):
    assert jobs.staging_append(spark, folder).count() == 8
    assert jobs.page_ingest(spark, folder).count() == 4
    # Three valid CSV rows, then three valid page rows.
    loaded = jobs.end_to_end_refresh(spark, folder)
    assert sorted(r["event_id"] for r in loaded.collect()) == list(range(6))
    assert jobs.end_to_end_refresh(spark, empty).count() == 0
