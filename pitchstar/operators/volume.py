"""Matches and distinct teams by season, country and competition, at every level of detail.

Each level is a stored summary: an exact count and a HyperLogLog sketch of the
team ids. Summaries of different matches add up, so later matches are summarised
alone and merged, without reading earlier ones again.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchstar.functions.calendar import season_of
from pitchstar.operators.analytics import wide_matches

LEVELS = ["season", "country", "competition"]
SKETCH_BITS = 14  # a relative error of about 0.8 per cent


def summarise(events: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """One mergeable row per (season, country, competition): matches and ``sketch``.

    Facts and names are those of ``wide_matches``; a competition stored under two ids is one.
    """
    named = wide_matches(events, competitions, teams).select("event_id", "country", "competition", season_of(F.col("start_time")).alias("season"))
    facts = events.select("event_id", "home_id", "away_id").join(named, "event_id")
    # Each match is counted with its home side only.
    sides = F.array(*[F.struct(F.col(f"{side}_id").alias("team_id"), F.lit(n).alias("n")) for side, n in (("home", 1), ("away", 0))])
    return facts.select(*LEVELS, F.inline(sides)).groupBy(*LEVELS).agg(
        F.sum("n").alias("matches"), F.hll_sketch_agg("team_id", SKETCH_BITS).alias("sketch")
    )


def add_matches(path: str, events: DataFrame, competitions: DataFrame, teams: DataFrame) -> None:
    """Append the summaries of further matches to those stored at ``path``."""
    summarise(events, competitions, teams).write.mode("append").parquet(path)


def volume_cube(spark: SparkSession, path: str) -> DataFrame:
    """All eight levels from the stored summaries: season, country, competition (NULL: all), matches and estimated teams."""
    stored = spark.read.parquet(path)
    totals = F.sum("matches").alias("matches"), F.hll_union_agg("sketch").alias("sketch")
    finest = stored.groupBy(*LEVELS).agg(*totals)

    def level(kept: tuple[str, ...]) -> DataFrame:
        names = [F.col(c) if c in kept else F.lit(None).cast(finest.schema[c].dataType).alias(c) for c in LEVELS]
        return finest.groupBy(*kept).agg(*totals).select(*names, "matches", "sketch")

    levels = [level(kept) for n in range(len(LEVELS) + 1) for kept in combinations(LEVELS, n)]
    rows = reduce(DataFrame.unionByName, levels).where("matches is not null")
    return rows.select(*LEVELS, "matches", F.hll_sketch_estimate("sketch").cast("double").alias("teams"))
