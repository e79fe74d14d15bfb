"""Mending a stored star: one id per natural key, no broken facts, no replayed matches.

The first id of a (name, country) replaces its others. Facts are then checked
against the dimensions and grouped by their four columns, so each match keeps
its smallest event id. Everything that goes is listed with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchstar.operators.analytics import times_dim
from pitchstar.operators.star import smallest_ids
from pitchstar.sources.warehouse import Star

FACT = ["start_time", "home_id", "away_id", "competition_id"]


def id_replacements(dim: DataFrame, id_col: str) -> DataFrame:
    """Every id of a dimension (``id``) with the smallest id of its name and country (``kept_id``)."""
    kept = smallest_ids(dim, id_col).withColumnRenamed(id_col, "kept_id")
    return dim.select("name", "country", F.col(id_col).alias("id")).join(kept, ["name", "country"]).select("id", "kept_id")


def checked_facts(events: DataFrame, competition_ids: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Facts with replaced references and the first ``reason`` that bars them, NULL for sound ones.

    A reference without a dimension row keeps its value.
    """
    out = events
    for col, ids in [("competition_id", competition_ids), ("home_id", team_ids), ("away_id", team_ids)]:
        out = out.join(ids.select(F.col("id").alias(col), F.col("kept_id").alias(f"_{col}")), col, "left")
    reason = (
        F.when(F.col("_competition_id").isNull(), F.lit("no_competition"))
        .when(F.col("_home_id").isNull(), F.lit("no_home_team"))
        .when(F.col("_away_id").isNull(), F.lit("no_away_team"))
        .when(F.col("_home_id") == F.col("_away_id"), F.lit("self_match"))
    )
    refs = [F.coalesce(f"_{c}", c).alias(c) for c in ["home_id", "away_id", "competition_id"]]
    return out.select("event_id", "start_time", *refs, reason.alias("reason"))


def repair(events: DataFrame, competitions: DataFrame, teams: DataFrame, star: Star) -> DataFrame:
    """Write the repaired star into the empty ``star`` and return its facts.

    Beside the star's own tables it holds ``merged_ids`` (table, id, kept_id),
    ``broken_facts`` (with their reason) and ``dropped_replays`` (with the
    event id that stays).
    """
    spark = star.spark
    merged = []
    for name, dim, id_col in [("competitions", competitions, "competition_id"), ("teams", teams, "team_id")]:
        ids = id_replacements(dim, id_col)
        ids.withColumn("tbl", F.lit(name)).write.mode("append").partitionBy("tbl").parquet(star.path("id_replacements"))
        stored = spark.read.parquet(star.path("id_replacements")).where(F.col("tbl") == name)
        star.append(name, dim.join(stored.where("id = kept_id").select(F.col("id").alias(id_col)), id_col, "left_semi"))
        merged.append(stored)
    replaced = merged[0].unionByName(merged[1])
    replaced.where("id != kept_id").select("tbl", "id", "kept_id").write.parquet(star.path("merged_ids"))

    checked_facts(events, *merged).write.parquet(star.path("checked_facts"))
    checked = spark.read.parquet(star.path("checked_facts"))
    checked.where(F.col("reason").isNotNull()).write.parquet(star.path("broken_facts"))
    sound = checked.where(F.col("reason").isNull()).drop("reason")
    firsts = sound.groupBy(*FACT).agg(F.min("event_id").alias("event_id"), F.count(F.lit(1)).alias("_n"))
    star.write_events(firsts.orderBy("start_time"), 0)
    repeated = firsts.where("_n > 1").select(*FACT, F.col("event_id").alias("kept_event_id"))
    replays = sound.join(repeated, FACT).where(F.col("event_id") != F.col("kept_event_id"))
    replays.select("event_id", "kept_event_id", *FACT).write.parquet(star.path("dropped_replays"))
    star.mark_batch(0, 0)
    star.append("times", times_dim(star.events()))
    return star.events()
