"""Loads over whole tables: round trips, preserved ids, replays and equivalent load orders."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchstar.functions.kickoff import valid_rows
from pitchstar.operators import star
from pitchstar.plans import deliveries, jobs, loads
from pitchstar.session import new_work_folder
from pitchstar.sources import csv_files, pages, warehouse
from pitchstar.sources.warehouse import Star

KEY = ["start_time", "competition", "country", "home", "away"]


def _natural(df):
    return Counter(tuple(r) for r in df.select(*KEY).collect())


def _counted(df):
    """``df`` and an accumulator of the rows that were read of it."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count(value):
        rows.add(1)
        return True

    return df.where(count.asNondeterministic()(df.columns[0])), rows


def _valid_staged(spark, folder):
    staged = csv_files.staged_rows(warehouse.read_table(spark, folder, "match_files"))
    return valid_rows(staged).select("start_time", "competition", "country", "home", "away")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_round_trip(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    loaded = jobs.historical_load(spark, folder)
    assert _natural(loaded) == _natural(_valid_staged(spark, folder))
    ids = [r["event_id"] for r in loaded.select("event_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_increment_keeps_snapshot_and_adds_every_valid_page_row(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    root = new_work_folder(spark, "test-increment")
    added = loads.incremental_load(spark, folder, warehouse.read_table(spark, folder, "result_pages"), root)
    batch = valid_rows(pages.extract_matches(warehouse.read_table(spark, folder, "result_pages")))
    assert _natural(added) == _natural(batch)

    s = Star(spark, root, folder)
    stored = warehouse.matches(spark, folder)
    snapshot_ids = {r["event_id"] for r in stored.select("event_id").collect()}
    new_ids = [r["event_id"] for r in added.select("event_id").collect()]
    assert not snapshot_ids & set(new_ids)
    assert min(new_ids) > max(snapshot_ids)
    assert s.events().count() == stored.count() + len(new_ids)
    # Stored dimension rows keep their ids; new keys are numbered above them.
    stored_teams = {(r["team_id"], r["name"], r["country"]) for r in warehouse.teams(spark, folder).collect()}
    all_teams = {(r["team_id"], r["name"], r["country"]) for r in s.teams().collect()}
    assert stored_teams <= all_teams
    # Times hold each kick-off once.
    t = s.times()
    assert t.count() == t.select("start_time").distinct().count()


def test_replay_equals_single_application(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rp = warehouse.read_table(spark, folder, "result_pages")
    twice = {r["tbl"]: r["n_rows"] for r in loads.replay_increment(spark, folder, rp, new_work_folder(spark, "test-replay")).collect()}
    root = new_work_folder(spark, "test-single")
    loads.incremental_load(spark, folder, rp, root)
    single = {r["tbl"]: r["n_rows"] for r in loads.table_counts(Star(spark, root, folder)).collect()}
    assert twice == single


def test_a_batch_is_read_once_for_each_table_that_it_adds_to(spark):
    at = dt.datetime(2020, 5, 1, 15)
    rows = [(at, "X", "Cup", "A", "B"), (at, "X", "Cup", "B", "A"), (at, "Y", "Cup", "A", "C"), (at + dt.timedelta(1), "X", "League", "A", "D")]
    s = Star(spark, new_work_folder(spark, "test-growth"))
    s.create()
    for n in (4, 3):
        batch = spark.createDataFrame(rows[:n], "start_time timestamp_ntz, country string, competition string, home string, away string")
        valid, read = _counted(batch)
        loads.grow_dimensions(s, valid)
        assert read.value == 2 * n  # for competitions and for teams
        loads.grow_times(s, valid, at, at + dt.timedelta(1))
        assert read.value == 3 * n
        # The second batch brings nothing new.
        assert sorted(tuple(r)[:3] for r in s.competitions().collect()) == [(0, "Cup", "X"), (1, "League", "X"), (2, "Cup", "Y")]
        assert sorted(tuple(r)[:3] for r in s.teams().collect()) == [(0, "A", "X"), (1, "B", "X"), (2, "D", "X"), (3, "A", "Y"), (4, "C", "Y")]
        assert sorted(r["start_time"] for r in s.times().collect()) == [at, at + dt.timedelta(1)]


def test_history_then_increment_equals_full_load(spark, data_dir):
    assert jobs.load_equivalence_check(spark, f"{data_dir}/sf0.01").count() == 0


def test_load_orders_are_compared_over_one_choice_of_deliveries(spark):
    first, again = dt.datetime(2020, 1, 3), dt.datetime(2020, 1, 4)
    header, name = "Country,Competition,Time,Home,Away,Date", "{}.csv"
    # Made-up deliveries: the later file came again without one of its matches, and one file has no day in its name.
    rows = [(name.format(day), 1, header, first) for day in ("20170101", "20190101", "undated")]
    rows += [(name.format("20170101"), 2, "X,Cup,15:00,A,B,20170101", first), (name.format("undated"), 2, "X,Cup,15:00,A,D,20170105", first)]
    rows += [(name.format("20190101"), k, f"X,Cup,15:00,A,{'BC'[k - 2]},20190101", first) for k in (2, 3)]
    rows += [(name.format("20190101"), 2, "X,Cup,15:00,A,B,20190101", again), (None, 2, "X,Cup,15:00,A,Z,20190101", again)]
    files = spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp_ntz")
    delivered, read = _counted(files.select("line_no", "file_name", "line", "arrived_at"))
    root = new_work_folder(spark, "test-orders")
    assert loads.load_equivalence_check(spark, delivered, root).count() == 0
    assert read.value == 2 * len(rows)  # once for the latest delivery of each file, once for its lines
    away = [Counter(r["away"] for r in Star(spark, f"{root}/{run}").named_events().collect()) for run in "ab"]
    assert away == [Counter("BBD")] * 2


def test_correction_upsert_equals_load_of_latest_content(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = jobs.file_correction_upsert(spark, folder)
    assert _natural(got) == _natural(_valid_staged(spark, folder))


def test_surrogate_keys_equal_a_global_ranking(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = [(r["team_id"], r["country"], r["name"]) for r in jobs.surrogate_keys(spark, folder, next_id=100).collect()]
    names = sorted({(c, n) for _, c, n in got})
    assert sorted(got) == [(100 + i, c, n) for i, (c, n) in enumerate(names)]


def test_numbering_is_dense_ordered_and_spread_over_tasks(spark, data_dir):
    import contextlib
    import io

    from pitchstar.operators.keys import dense_index

    facts = _valid_staged(spark, f"{data_dir}/odd").repartition(5)
    order = ["start_time", "competition", "country", "home", "away"]
    start = spark.createDataFrame([(7,)], "next_id long")
    numbered = dense_index(facts, "event_id", start, order)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        numbered.explain()
    assert "Window" not in plan.getvalue()
    rows = sorted((r["event_id"], *[r[c] for c in order]) for r in numbered.collect())
    assert [r[0] for r in rows] == list(range(7, 7 + len(rows)))
    assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_events_fact_uses_smallest_stored_ids(spark, data_dir):
    folder = f"{data_dir}/odd"
    staged = csv_files.staged_rows(warehouse.read_table(spark, folder, "match_files"))
    comps = warehouse.competitions(spark, folder)
    teams = warehouse.teams(spark, folder)
    got = Counter(tuple(r) for r in star.events_fact(staged, comps, teams).drop("event_id").collect())
    cid = {}
    for r in comps.collect():
        k = (r["name"], r["country"])
        cid[k] = min(cid.get(k, r["competition_id"]), r["competition_id"])
    tid = {}
    for r in teams.collect():
        k = (r["name"], r["country"])
        tid[k] = min(tid.get(k, r["team_id"]), r["team_id"])
    want = Counter()
    for r in valid_rows(staged).collect():
        c = cid.get((r["competition"], r["country"]))
        h = tid.get((r["home"], r["country"]))
        a = tid.get((r["away"], r["country"]))
        if None not in (c, h, a):
            want[(r["start_time"], h, a, c)] += 1
    assert got == want


def test_file_deliveries_flags_changed_redeliveries(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    mf = warehouse.read_table(spark, folder, "match_files")
    out = deliveries.file_deliveries(mf)
    per_file = mf.dropDuplicates(["file_name", "arrived_at", "line_no"]).groupBy("file_name").agg(
        F.countDistinct("arrived_at").alias("d")
    )
    want = {r["file_name"]: r["d"] for r in per_file.collect()}
    got = {r["file_name"]: r["deliveries"] for r in out.collect()}
    assert got == want
    assert all(not r["changed"] for r in out.where("deliveries = 1").collect())
