"""Sketch estimates against exact answers, components against union-find, thin-day detection."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitchstar.operators import analytics, estimates, graph
from pitchstar.schemas import EVENTS
from pitchstar.sources import warehouse


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_teams_within_five_percent(spark, data_dir, scale):
    ev = warehouse.matches(spark, f"{data_dir}/{scale}")
    exact = {r["competition_id"]: r["teams"] for r in analytics.competition_team_counts(ev).collect()}
    got = {r["competition_id"]: r["approx_teams"] for r in estimates.distinct_teams_approx(ev).collect()}
    assert set(got) == set(exact)
    for cid, n in exact.items():
        assert abs(got[cid] - n) <= 0.05 * n, (cid, got[cid], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kickoff_quartiles_within_rank_error(spark, data_dir, scale):
    ev = warehouse.matches(spark, f"{data_dir}/{scale}")
    minutes = {}
    for r in ev.select("competition_id", (F.hour("start_time") * 60 + F.minute("start_time")).alias("m")).collect():
        minutes.setdefault(r["competition_id"], []).append(r["m"])
    got = {r["competition_id"]: r for r in estimates.kickoff_quantiles_approx(ev).collect()}
    assert set(got) == set(minutes)
    for cid, values in minutes.items():
        values.sort()
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            exact_rank = max(1, math.ceil(q * n))
            v = got[cid][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cid, col, v)
            assert min(abs(r - exact_rank) for r in ranks) <= tol, (cid, col, v)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_equal_union_find(spark, data_dir, scale):
    ev = warehouse.matches(spark, f"{data_dir}/{scale}")
    pairs = [(r["home_id"], r["away_id"]) for r in ev.select("home_id", "away_id").collect()]
    nodes = {x for p in pairs for x in p}
    want = _union_find(pairs, nodes)
    got = {r["team_id"]: r["component"] for r in graph.team_components(ev).collect()}
    assert got == want


def _facts(spark, rows):
    data = [(i, t, h, a, 1) for i, (t, h, a) in enumerate(rows)]
    return spark.createDataFrame(data, EVENTS)


def test_components_of_chain_self_match_and_islands(spark):
    t = dt.datetime(2020, 1, 1, 15, 0)
    # A long chain 10-11-...-40 (needs many rounds without jumping), a team that
    # only plays itself, and a separate pair.
    chain = [(t, 10 + i + 1, 10 + i) for i in range(30)]
    rows = chain + [(t, 7, 7), (t, 5, 6), (t, 6, 5)]
    got = {r["team_id"]: r["component"] for r in graph.team_components(_facts(spark, rows)).collect()}
    assert got[7] == 7
    assert got[5] == got[6] == 5
    assert all(got[10 + i] == 10 for i in range(31))
    assert len(got) == 31 + 3


def test_thin_day_is_flagged(spark):
    # Ten matches every day of March 2020, except one day with a single match.
    start = dt.datetime(2020, 3, 1, 12, 0)
    rows = []
    for d in range(31):
        day = start + dt.timedelta(days=d)
        k = 1 if d == 17 else 10
        rows += [(day + dt.timedelta(minutes=j), 100 + j, 200 + j) for j in range(k)]
    out = estimates.volume_anomaly_days(_facts(spark, rows)).collect()
    assert [r["day"] for r in out] == [dt.date(2020, 3, 18)]
    assert out[0]["n"] == 1 and out[0]["expected"] == pytest.approx(10.0)


def test_day_without_matches_counts_as_zero(spark):
    start = dt.datetime(2020, 3, 1, 12, 0)
    rows = []
    for d in range(31):
        if d == 9:
            continue
        day = start + dt.timedelta(days=d)
        rows += [(day + dt.timedelta(minutes=j), 100 + j, 200 + j) for j in range(8)]
    out = estimates.volume_anomaly_days(_facts(spark, rows)).collect()
    assert [(r["day"], r["n"]) for r in out] == [(dt.date(2020, 3, 10), 0)]


def test_month_that_is_thin_throughout_is_flagged(spark):
    # Ten matches a day in March 2019 and 2021, two a day in March 2020.
    rows = []
    for year, k in ((2019, 10), (2020, 2), (2021, 10)):
        for d in range(31):
            day = dt.datetime(year, 3, 1, 12, 0) + dt.timedelta(days=d)
            rows += [(day + dt.timedelta(minutes=j), 100 + j, 200 + j) for j in range(k)]
    out = estimates.volume_anomaly_days(_facts(spark, rows)).collect()
    assert {r["day"] for r in out} == {dt.date(2020, 3, 1) + dt.timedelta(days=d) for d in range(31)}
