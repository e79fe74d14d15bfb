"""Checks of the stored star on small made-up tables with odd rows."""

import datetime as dt

from pitchstar.operators.quality import orphan_matches, warehouse_audit
from pitchstar.schemas import COMPETITIONS, TEAMS

FACTS = "event_id bigint, start_time timestamp_ntz, home_id bigint, away_id bigint, competition_id bigint"


def test_orphans_one_row_per_broken_reference_including_null(spark):
    t = dt.datetime(2020, 1, 1, 15, 0)
    events = spark.createDataFrame(
        [(1, t, 10, None, 5), (2, t, 10, 11, 6), (3, t, 99, 98, 5), (4, t, 10, 11, 5)], FACTS
    )
    comps = spark.createDataFrame([(5, "A", "X", None), (5, "A", "X", None)], COMPETITIONS)
    teams = spark.createDataFrame([(10, "T", "X", None), (11, "U", "X", None)], TEAMS)
    got = sorted(tuple(r) for r in orphan_matches(events, comps, teams).collect())
    assert got == [(1, "away_id", None), (2, "competition_id", 6), (3, "away_id", 98), (3, "home_id", 99)]


def test_references_are_grouped_before_they_are_compared(spark):
    # An anti-join with the dimensions would sort every fact of a frequent competition in one task.
    events = spark.createDataFrame([(k, dt.datetime(2020, 1, 1), 1, 2, 5) for k in range(10)], FACTS)
    comps, teams = spark.createDataFrame([], COMPETITIONS), spark.createDataFrame([(1, "T", "X", None)], TEAMS)
    found = orphan_matches(events, comps, teams)
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted((k, *ref) for k in range(10) for ref in [("away_id", 2), ("competition_id", 5)])


def test_ids_are_counted_in_as_many_tasks_as_set(spark):
    # Spark may merge the parts of any other shuffle, and ids compress to next to nothing.
    events = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 1, 1, 5)] * 2, FACTS)
    audit = warehouse_audit(events, spark.createDataFrame([(5, "A", "X", None)], COMPETITIONS), spark.createDataFrame([(1, "T", "X", None)], TEAMS))
    assert [tuple(r) for r in audit.collect()] == [("duplicate_id", "events", "event_id", "1", 2)]
    assert "REPARTITION_BY_NUM" in audit._jdf.queryExecution().executedPlan().toString()
