"""Building the star from staged match rows.

Staged rows carry the six text fields ``country, competition, time, home,
away, date``. Valid rows (see :mod:`pitchstar.functions.kickoff`) become one
fact each; their (competition, country) pairs and their (home or away,
country) pairs become dimension rows. Names are compared exactly.

Dimension lookups collapse a natural key stored under several ids to its
smallest id first, so the lookup side has one row per key and the join can
never multiply facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchstar.functions.calendar import calendar_parts
from pitchstar.functions.kickoff import valid_rows
from pitchstar.operators.keys import dense_index


def competition_keys(staged_valid: DataFrame) -> DataFrame:
    """Distinct (name, country) of the staged competitions."""
    return staged_valid.select(F.col("competition").alias("name"), "country").distinct()


def team_keys(staged_valid: DataFrame) -> DataFrame:
    """Distinct (name, country) over home and away in one scan."""
    return staged_valid.select(F.explode(F.array("home", "away")).alias("name"), "country").distinct()


def surrogate_keys(keys: DataFrame, id_col: str, next_id=0) -> DataFrame:
    """Number distinct (name, country) pairs by (country, name) in code-point order from ``next_id``."""
    return dense_index(keys.select("name", "country"), id_col, next_id, order=["country", "name"]).select(
        "name", "country", id_col
    )


def dimension(keys: DataFrame, id_col: str, next_id=0) -> DataFrame:
    """Dimension rows (id, name, country, alternative_names) for the given keys."""
    return surrogate_keys(keys, id_col, next_id).select(
        id_col, "name", "country", F.lit(None).cast("string").alias("alternative_names")
    )


def competitions_dim(staged: DataFrame) -> DataFrame:
    return dimension(competition_keys(valid_rows(staged)), "competition_id")


def teams_dim(staged: DataFrame) -> DataFrame:
    return dimension(team_keys(valid_rows(staged)), "team_id")


def participants(staged: DataFrame) -> DataFrame:
    """Per (name, country): valid staged matches played at home and away, repeats counted."""
    v = valid_rows(staged)
    sides = v.select(
        "country",
        F.explode(
            F.array(
                F.struct(F.col("home").alias("name"), F.lit(1).alias("h"), F.lit(0).alias("a")),
                F.struct(F.col("away").alias("name"), F.lit(0).alias("h"), F.lit(1).alias("a")),
            )
        ).alias("s"),
    )
    return sides.groupBy(F.col("s.name").alias("name"), "country").agg(
        F.sum("s.h").cast("long").alias("home_matches"), F.sum("s.a").cast("long").alias("away_matches")
    )


def smallest_ids(dim: DataFrame, id_col: str) -> DataFrame:
    """One row per stored (name, country) with its smallest id."""
    return dim.groupBy("name", "country").agg(F.min(id_col).alias(id_col))


def with_competition_id(rows: DataFrame, competitions: DataFrame) -> DataFrame:
    """Inner lookup of competition_id by (competition, country)."""
    c = smallest_ids(competitions, "competition_id").withColumnRenamed("name", "competition")
    return rows.join(c, ["competition", "country"])


def with_team_ids(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Inner lookup of home_id and away_id, each by name under the row's country."""
    t = smallest_ids(teams, "team_id")
    h = t.select(F.col("name").alias("home"), "country", F.col("team_id").alias("home_id"))
    a = t.select(F.col("name").alias("away"), "country", F.col("team_id").alias("away_id"))
    return rows.join(h, ["home", "country"]).join(a, ["away", "country"])


def keyed_facts(valid: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """Valid rows with their three dimension ids; rows missing any id drop out."""
    return with_team_ids(with_competition_id(valid, competitions), teams)


def events_fact(staged: DataFrame, competitions: DataFrame, teams: DataFrame, next_id=0) -> DataFrame:
    """Facts (event_id, start_time, home_id, away_id, competition_id) of valid staged rows."""
    keyed = keyed_facts(valid_rows(staged), competitions, teams).select(
        "start_time", "home_id", "away_id", "competition_id"
    )
    return dense_index(keyed, "event_id", next_id).select(
        "event_id", "start_time", "home_id", "away_id", "competition_id"
    )


def new_kickoff_times(valid: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Distinct batch start_times that no stored fact has, with calendar parts."""
    times = valid.select("start_time").distinct()
    seen = stored_events.select("start_time")
    return times.join(seen, "start_time", "left_anti").select("start_time", *calendar_parts(F.col("start_time")))
