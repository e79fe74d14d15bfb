"""Repeats, and the clubs behind spellings that no list explains."""

import datetime as dt

import pytest
from pitchstar.plans import jobs

LOG = "log_id long, channel string, begin_time timestamp_ntz, end_time timestamp_ntz, home string, away string"
TEAMS = "team_id long, name string, country string, alternative_names string"
LABELS = "label_id long, team_id long, written string, same_club boolean, held_out boolean"
EVENTS = "event_id long, start_time timestamp_ntz, home_id long, away_id long, competition_id long"


def at(day, hour=0, minute=0):
    return dt.datetime(2021, 3, day, hour, minute)


@pytest.fixture(scope="module")
def stored(spark):
    teams = [(1, "Alpha FC", "X", None), (2, "Beta FC", "X", None), (3, "Alpha FC", "Europe", None), (4, "Gamma", "X", None)]
    events = [(10, at(1, 15), 1, 2, 0), (11, at(1, 15), 1, 2, 0), (12, at(5, 15), 3, 2, 0), (13, at(9, 15), 2, 1, 0)]
    return spark.createDataFrame(teams, TEAMS), spark.createDataFrame(events, EVENTS)


def test_every_entry_is_live_or_a_repeat(spark, data_dir):
    folder = f"{data_dir}/odd"
    live = {r["log_id"] for r in jobs.tv_log_matches(spark, folder).where("matches > 0").collect()}
    repeats = [r["log_id"] for r in jobs.broadcast_repeats(spark, folder).collect()]
    assert len(repeats) == len(set(repeats)) and not live & set(repeats)
    assert len(live) + len(repeats) == spark.read.parquet(f"{folder}/tv_log.parquet").count()


@pytest.fixture(scope="module")
def short_forms(spark):
    """300 clubs that a channel may all call "ath", each playing its own opponent on the same afternoon."""
    n = 300
    teams = [(k, f"Athletic {k}", "X", None) for k in range(n)] + [(n + k, f"Rival {k}", "X", None) for k in range(n)]
    events = [(k, at(1, 15), k, n + k, 0) for k in range(n)]
    labels = [(k, k, "Ath", True, False) for k in range(n)]
    log = [(k, "c", at(1 + k % 2, 15), at(1 + k % 2, 17), "ATH", f"Rival {k}") for k in range(n)]
    return [spark.createDataFrame(*table) for table in ((log, LOG), (labels, LABELS), (teams, TEAMS), (events, EVENTS))]


def test_scores_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert jobs.spelling_resolver_score(spark, folder).first()["share"] >= 0.95
    shares = {r["kind"]: r["share"] for r in jobs.tv_log_recognition_score(spark, folder).collect()}
    assert shares["live"] >= 0.95 and shares["repeat"] >= 0.85
