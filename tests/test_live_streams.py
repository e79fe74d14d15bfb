"""Streams that join, wait and correct: cut into runs in several ways, against the whole tables at once."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pitchstar.operators.history import listing_spans
from pitchstar.plans import jobs
from pitchstar.streaming import feeds, month_counts

FILES = "file_name string, line_no int, line string, arrived_at timestamp_ntz"


def at(day, hour=0, minute=0):
    return dt.datetime(2021, 3, day, hour, minute)


def delivery(name, arrived, *records):
    return [(name, k + 1, line, arrived) for k, line in enumerate(["header", *records])]


def match(home, day="20210301", time="15:00", competition="Cup"):
    return f"X,{competition},{time},{home},Away,{day}"


# Made-up deliveries: a correction, one that comes back, an identical one, a file that is emptied, late and silent feeds.
DELIVERIES = [
    delivery("h/20210301_a.csv", at(2, 6), match("A"), match("B"), match("B"), "no record"),
    delivery("h/20210302_a.csv", at(3, 7), match("C", "20210402")),
    delivery("h/20210301_b.csv", at(3, 8), match("D", competition="League")),
    delivery("h/20210301_a.csv", at(4, 6), match("A"), match("B")),
    delivery("h/20210303_a.csv", at(5, 6), match("E")),
    delivery("h/20210301_a.csv", at(6, 6), match("A"), match("B"), match("B")),
    delivery("h/20210301_a.csv", at(7, 6), match("A"), match("B"), match("B")),
    delivery("h/20210302_a.csv", at(8, 7), "nothing"),
    delivery("undated.csv", at(9, 7), match("F")),
]


def land(spark, rows, schema, folder, number):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{number:04d}")


@pytest.mark.parametrize("runs", [1, 3, 9])
def test_counts_follow_corrections(spark, tmp_path, runs):
    landing, root, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    for run in range(runs):
        for k, rows in enumerate(DELIVERIES):
            if k * runs // len(DELIVERIES) == run:
                land(spark, rows, FILES, landing, k)
        found = month_counts.run_month_counts(spark, landing, root, checkpoint, files_per_trigger=2).collect()
        latest = {rows[0][0]: rows for k, rows in enumerate(DELIVERIES) if k * runs // len(DELIVERIES) <= run}
        fields = [line.split(",") for rows in latest.values() for _, _, line, _ in rows if line.count(",") == 5]
        assert {tuple(r)[:4]: r["matches"] for r in found} == Counter((f[0], f[1], int(f[5][:4]), int(f[5][4:6])) for f in fields)


def test_a_delivery_in_parts_counts_each_line_once(spark, tmp_path):
    landing, root, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    rows = delivery("h/20210301_a.csv", at(2, 6), match("A"), match("B"), match("C"))
    for k, part in enumerate([rows[:3], rows[1:], rows]):
        land(spark, part, FILES, landing, k)
        found = month_counts.run_month_counts(spark, landing, root, checkpoint).collect()
        assert [r["matches"] for r in found] == [2 if k == 0 else 3]


def test_counts_equal_those_of_the_current_files(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/odd/match_files.parquet")
    middle = F.lit("2016-06-01").cast("timestamp_ntz")
    for k, part in enumerate([files.where(F.col("arrived_at") < middle), files.where(F.col("arrived_at") >= middle)]):
        part.write.parquet(f"{tmp_path}/landing/{k}")
        found = month_counts.run_month_counts(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    valid = jobs.valid_rows(jobs.csv_staging_load(spark, f"{data_dir}/odd"))
    months = valid.groupBy("country", "competition", F.year("start_time"), F.month("start_time")).count()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, months.collect()))


def test_spans_of_listings(spark):
    files = spark.createDataFrame([row for rows in [*DELIVERIES, DELIVERIES[3]] for row in rows], FILES)
    spans = listing_spans(files)
    found = Counter((r["home"], r["known_from"].day, r["known_to"] and r["known_to"].day) for r in spans.collect())
    assert found == Counter({("A", 2, None): 1, ("B", 2, None): 1, ("B", 2, 4): 1, ("B", 6, None): 1, ("C", 3, 8): 1, ("D", 3, None): 1, ("E", 5, None): 1, ("F", 9, None): 1})
    assert Counter(r["home"] for r in listing_spans(files, "2021-03-04 06:00:00").collect()) == Counter("ABCD")
    assert listing_spans(files.where("false")).collect() == []


def test_known_at_a_moment_is_what_a_load_gives_then(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/odd/match_files.parquet")
    key = ["start_time", "competition", "country", "home", "away"]
    for moment in ("2015-03-01 12:00:00", "2030-01-01"):
        arrived = files.where(F.col("arrived_at") <= F.lit(moment).cast("timestamp_ntz"))
        staged = jobs.valid_rows(jobs.csv_files.staged_rows(arrived)).select(*key).collect()
        assert Counter(map(tuple, staged)) == Counter(map(tuple, listing_spans(files, moment).select(*key).collect()))


def overdue(deliveries):
    """Feeds judged by plain Python."""
    arrivals = defaultdict(list)
    for rows in deliveries:
        if found := re.match(r".*([0-9]{8})(.*)$", rows[0][0]):
            arrivals[found[2]].append((rows[0][3], dt.datetime.strptime(found[1], "%Y%m%d").date()))
    now, out = max(rows[0][3] for rows in deliveries), set()
    for feed, files in arrivals.items():
        day = min(files)[1]
        while (due := dt.datetime.combine(day, dt.time(7)) + dt.timedelta(days=1)) <= now:
            came = [a for a, d in files if d == day]
            if not came or min(came) > due:
                out.add((feed, day, min(came, default=None)))
            day += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("runs", [1, 9])
def test_overdue_feeds(spark, tmp_path, runs):
    landing, root, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    for run in range(runs):
        ready = [k for k in range(len(DELIVERIES)) if k * runs // len(DELIVERIES) <= run]
        for k in ready:
            if k * runs // len(DELIVERIES) == run:
                land(spark, DELIVERIES[k], FILES, landing, k)
        found = feeds.run_overdue_watch(spark, landing, root, checkpoint, files_per_trigger=3).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == overdue([DELIVERIES[k] for k in ready])
