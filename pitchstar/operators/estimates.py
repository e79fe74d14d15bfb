"""One-pass estimates over the stored facts and a check for thin match days.

The estimators are mergeable sketches (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles), so Spark computes them as partial
aggregates before the shuffle: a competition holding a large share of all
facts costs one sketch per map task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchstar.functions.calendar import date_spine_between, weekday_sunday0

# Relative standard deviation asked of the distinct-count sketch. At 1% a
# 5% error is five standard deviations away.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summary: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_teams_approx(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct home or away ids per competition."""
    sides = events.select("competition_id", F.explode(F.array("home_id", "away_id")).alias("team_id"))
    return sides.groupBy("competition_id").agg(
        F.approx_count_distinct("team_id", rsd).cast("double").alias("approx_teams")
    )


def kickoff_quantiles_approx(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the kick-off minute of day per competition."""
    minute = (F.hour("start_time") * 60 + F.minute("start_time")).cast("int")
    q = F.percentile_approx(minute, [0.25, 0.5, 0.75], accuracy)
    return (
        events.groupBy("competition_id")
        .agg(q.alias("_q"))
        .select(
            "competition_id",
            F.col("_q")[0].cast("int").alias("q25"),
            F.col("_q")[1].cast("int").alias("q50"),
            F.col("_q")[2].cast("int").alias("q75"),
        )
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """Facts per day for every day between the first and last match day, zero where none."""
    seen = events.groupBy(F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    bounds = seen.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = date_spine_between(bounds, "lo", "hi")
    return spine.join(seen, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def volume_anomaly_days(events: DataFrame, threshold: float = 0.5, chance: float = 0.02) -> DataFrame:
    """Days whose match count is far below what their month and weekday predict.

    The expectation is multiplicative: the level of the day's month times the
    median ratio of that weekday's counts to their month level over the whole
    history (weekends are busier). A month's level is its median daily count,
    or, if larger, the mean level of the same month one year earlier and
    later, so a month that is thin throughout is found as well.

    A day is flagged when its count is below ``threshold`` times the
    expectation and so few matches would turn up by chance with a probability
    of at most ``chance``. Chernoff's bound on the lower tail of a Poisson
    count gives that probability at every volume.

    Every step is a grouped aggregate over the day-sized table, so the cost
    is one pass over the facts plus work proportional to the number of days.
    """
    days = (
        daily_counts(events)
        .withColumn("month", F.trunc("day", "month"))
        .withColumn("weekday", weekday_sunday0(F.col("day").cast("timestamp_ntz")))
    )
    level = days.groupBy("month").agg(F.percentile_approx("n", 0.5, QUANTILE_ACCURACY).cast("double").alias("level"))
    with_level = days.join(level, "month")
    factor = (
        with_level.where(F.col("level") > 0)
        .groupBy("weekday")
        .agg(F.percentile_approx(F.col("n") / F.col("level"), 0.5, QUANTILE_ACCURACY).alias("factor"))
    )
    beside = level.select(
        F.explode(F.array(F.add_months("month", 12), F.add_months("month", -12))).alias("month"), F.col("level").alias("_beside")
    )
    usual = level.join(beside.groupBy("month").agg(F.avg("_beside").alias("_beside")), "month", "left").select(
        "month", F.greatest("level", "_beside").alias("usual")
    )
    scored = days.join(usual, "month").join(factor, "weekday", "left").withColumn(
        "expected", F.col("usual") * F.coalesce("factor", F.lit(1.0))
    )
    # n * ln(n / expected) is 0 for a day without matches.
    surplus = F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("expected"))).otherwise(F.lit(0.0))
    by_chance = F.exp(F.col("n") - F.col("expected") - surplus)
    return scored.where(
        (F.col("n") < F.lit(threshold) * F.col("expected")) & (by_chance <= chance)
    ).select(
        "day",
        "weekday",
        "n",
        F.round("expected", 2).alias("expected"),
        F.round(F.col("n") / F.col("expected"), 3).alias("ratio"),
    )
