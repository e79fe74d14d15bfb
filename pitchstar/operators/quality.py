"""Data-quality reports over a stored star, each returned as a DataFrame.

The declared keys of the star are never enforced by Parquet, so these jobs
find what a constraint would have rejected: NULLs, repeated ids, orphan
references, natural keys under several ids, replayed facts and days without
matches. Every check is a grouped aggregate or an anti-join, so it scales
with the tables and never brings rows to the driver.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pitchstar.operators.analytics import missing_match_days

SHARES = 64  # tasks that the facts of one competition are spread over
FACT_REFERENCES = [("competition_id", "competitions"), ("home_id", "teams"), ("away_id", "teams")]


def orphan_matches(events: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per fact and reference column that points to no dimension row.

    The three references of each fact are read in one scan as (col, ref_id)
    rows. Their values are grouped together with the dimension ids, map-side
    first, so a hot competition costs one row per task. (An anti-join would be
    moved below the grouping and sort every reference.) Only the
    few orphan ids found are joined back to the facts. There the references to
    a competition, and missing ones, are dealt out by event, because one value
    can have a tenth of all facts or more.
    """
    refs = events.select(
        "event_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("ref_id")) for c, _ in FACT_REFERENCES])
        ).alias("_r"),
    ).select("event_id", "_r.col", "_r.ref_id")
    dim_ids = None
    for col, dim in FACT_REFERENCES:
        src = competitions.select(F.col("competition_id").alias("ref_id")) if dim == "competitions" else teams.select(
            F.col("team_id").alias("ref_id")
        )
        part = src.where("ref_id is not null").select(F.lit(col).alias("col"), "ref_id", F.lit(1).alias("_stored"))
        dim_ids = part if dim_ids is None else dim_ids.unionByName(part)
    orphan_ids = (
        refs.select("col", "ref_id", F.lit(0).alias("_stored"))
        .unionByName(dim_ids)
        .groupBy("col", "ref_id")
        .agg(F.max("_stored").alias("_stored"))
        .where("_stored = 0")
        .select(F.col("col").alias("_c"), F.col("ref_id").alias("_id"))
    )

    def frequent(col: str, ref_id: str) -> Column:
        return (F.col(col) == "competition_id") | F.col(ref_id).isNull()

    shares = F.when(frequent("_c", "_id"), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    orphan_ids = orphan_ids.withColumn("_s", F.explode(shares))
    refs = refs.withColumn("_share", F.when(frequent("col", "ref_id"), F.pmod(F.hash("event_id"), F.lit(SHARES))).otherwise(0))
    # Null-safe, so a NULL reference (which points to no row) stays an orphan.
    hit = (F.col("col") == F.col("_c")) & F.col("ref_id").eqNullSafe(F.col("_id")) & (F.col("_share") == F.col("_s"))
    return refs.join(orphan_ids, hit, "left_semi").select("event_id", "col", "ref_id")


def self_matches(events: DataFrame) -> DataFrame:
    """Facts in which a team plays itself."""
    return events.where(F.col("home_id") == F.col("away_id")).select(
        "event_id", "start_time", "home_id", "away_id", "competition_id"
    )


def replayed_matches(events: DataFrame) -> DataFrame:
    """Matches stored under more than one event id, with the first id and the extra ones.

    Matches are counted first; only the ids of repeated ones are then gathered.
    """
    key = ["start_time", "home_id", "away_id", "competition_id"]
    repeated = events.groupBy(*key).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in key])
    same = F.lit(True)
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    ids = events.join(repeated, same, "left_semi").groupBy(*key).agg(F.sort_array(F.collect_list("event_id")).alias("_ids"))
    return ids.select(
        *key,
        F.size("_ids").cast("long").alias("n"),
        F.get("_ids", F.lit(0)).alias("first_event_id"),
        F.slice("_ids", F.lit(2), F.size("_ids")).alias("extra_ids"),
    )


def team_double_booking(events: DataFrame) -> DataFrame:
    """Teams shown playing more than one distinct match on one calendar day."""
    key = ["start_time", "home_id", "away_id", "competition_id"]
    matches = events.select(*key).distinct()
    app = matches.select(
        "start_time",
        "home_id",
        "away_id",
        "competition_id",
        F.explode(F.array_distinct(F.array("home_id", "away_id"))).alias("team_id"),
    )
    g = app.groupBy("team_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("start_time")).alias("kickoffs")
    )
    return g.where(F.col("n") > 1).select("team_id", "day", "n", "kickoffs")


def natural_key_duplicates(competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """(name, country) pairs stored in more than one row of a dimension."""

    def dups(df: DataFrame, tbl: str, id_col: str) -> DataFrame:
        return (
            df.groupBy("name", "country")
            .agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("min_id"), F.max(id_col).alias("max_id"))
            .where(F.col("n") > 1)
            .select(F.lit(tbl).alias("tbl"), "name", "country", "n", "min_id", "max_id")
        )

    return dups(competitions, "competitions", "competition_id").unionByName(dups(teams, "teams", "team_id"))


def multi_heading_teams(teams: DataFrame) -> DataFrame:
    """Club names stored under more than one heading country."""
    g = teams.groupBy("name").agg(F.array_sort(F.collect_set("country")).alias("countries"))
    return g.withColumn("n_countries", F.size("countries").cast("long")).where(F.col("n_countries") > 1).select(
        "name", "n_countries", "countries"
    )


@pandas_udf(StringType())
def fold_name(names):
    """NFKC form, case-folded, outer white space removed and inner runs made one blank."""

    def fold(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", v).casefold().split())

    return names.map(fold)


def team_name_variants(teams: DataFrame) -> DataFrame:
    """Team names in one country that differ only in case, blanks or Unicode form.

    Folding runs once per distinct (country, name), not per stored row.
    """
    distinct_names = teams.select("country", "name").distinct().withColumn("folded", fold_name(F.col("name")))
    groups = distinct_names.groupBy("country", "folded").agg(
        F.array_sort(F.collect_list("name")).alias("names"), F.count(F.lit(1)).alias("_k")
    ).where(F.col("_k") > 1)
    ids = (
        teams.join(distinct_names, ["country", "name"])
        .join(groups.select("country", "folded"), ["country", "folded"], "left_semi")
        .groupBy("country", "folded")
        .agg(F.array_sort(F.collect_list("team_id")).alias("ids"))
    )
    return groups.join(ids, ["country", "folded"]).select("country", "folded", "names", "ids")


def warehouse_audit(events: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """All findings of the star's checks in one long report (check, tbl, col, item, n)."""
    one = F.lit(1).cast("long")
    findings = []

    def nulls(df: DataFrame, tbl: str, id_col: str, cols: list[str]) -> None:
        empty = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        findings.append(
            df.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.explode(empty).alias("col")).select(
                F.lit("null").alias("check"), F.lit(tbl).alias("tbl"), "col", "item", one.alias("n")
            )
        )

    nulls(events, "events", "event_id", ["event_id", "start_time", "home_id", "away_id", "competition_id"])
    nulls(competitions, "competitions", "competition_id", ["competition_id", "name", "country"])
    nulls(teams, "teams", "team_id", ["team_id", "name", "country"])

    # Dealt out by number: ids compress so well that Spark would else merge many millions of them into one task.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for df, tbl, id_col in [(events, "events", "event_id"), (competitions, "competitions", "competition_id"), (teams, "teams", "team_id")]:
        findings.append(
            df.where(F.col(id_col).isNotNull())
            .select(id_col)
            .repartition(tasks, id_col)
            .groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(
                F.lit("duplicate_id").alias("check"),
                F.lit(tbl).alias("tbl"),
                F.lit(id_col).alias("col"),
                F.col(id_col).cast("string").alias("item"),
                "n",
            )
        )

    findings.append(
        orphan_matches(events.where(F.col("event_id").isNotNull()), competitions, teams)
        .where(F.col("ref_id").isNotNull())
        .select(
            F.lit("orphan").alias("check"),
            F.lit("events").alias("tbl"),
            "col",
            F.col("event_id").cast("string").alias("item"),
            one.alias("n"),
        )
    )

    for df, tbl, id_col in [(competitions, "competitions", "competition_id"), (teams, "teams", "team_id")]:
        findings.append(
            df.where(F.col("name").isNotNull() & F.col("country").isNotNull())
            .groupBy("name", "country")
            .agg(F.count_distinct(id_col).alias("n"))
            .where(F.col("n") > 1)
            .select(
                F.lit("duplicate_natural_key").alias("check"),
                F.lit(tbl).alias("tbl"),
                F.lit("name,country").alias("col"),
                F.concat(F.col("name"), F.lit("|"), F.col("country")).alias("item"),
                "n",
            )
        )

    findings.append(
        missing_match_days(events.where(F.col("start_time").isNotNull())).select(
            F.lit("missing_day").alias("check"),
            F.lit("events").alias("tbl"),
            F.lit("start_time").alias("col"),
            F.date_format("day", "yyyy-MM-dd").alias("item"),
            one.alias("n"),
        )
    )
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out


# DuckDB statements of what the checks return, over views named after the
# stored tables; used as test oracles.

ORPHAN_MATCHES_SQL = """
SELECT event_id, 'competition_id' AS col, competition_id AS ref_id FROM wh_matches
WHERE competition_id NOT IN (SELECT competition_id FROM wh_competitions)
UNION ALL
SELECT event_id, 'home_id', home_id FROM wh_matches WHERE home_id NOT IN (SELECT team_id FROM wh_teams)
UNION ALL
SELECT event_id, 'away_id', away_id FROM wh_matches WHERE away_id NOT IN (SELECT team_id FROM wh_teams)
"""

SELF_MATCHES_SQL = """
SELECT event_id, start_time, home_id, away_id, competition_id FROM wh_matches WHERE home_id = away_id
"""

REPLAYED_MATCHES_SQL = """
SELECT start_time, home_id, away_id, competition_id, count(*) AS n, min(event_id) AS first_event_id,
       list_slice(list(event_id ORDER BY event_id), 2, count(*)) AS extra_ids
FROM wh_matches GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

TEAM_DOUBLE_BOOKING_SQL = """
WITH m AS (SELECT DISTINCT start_time, home_id, away_id, competition_id FROM wh_matches),
app AS (SELECT start_time, home_id, away_id, competition_id, home_id AS team_id FROM m
        UNION SELECT start_time, home_id, away_id, competition_id, away_id FROM m)
SELECT team_id, CAST(start_time AS DATE) AS day, count(*) AS n,
       list_sort(list_distinct(list(start_time))) AS kickoffs
FROM app GROUP BY 1, 2 HAVING count(*) > 1
"""

NATURAL_KEY_DUPLICATES_SQL = """
SELECT 'competitions' AS tbl, name, country, count(*) AS n, min(competition_id) AS min_id, max(competition_id) AS max_id
FROM wh_competitions GROUP BY name, country HAVING count(*) > 1
UNION ALL
SELECT 'teams', name, country, count(*), min(team_id), max(team_id)
FROM wh_teams GROUP BY name, country HAVING count(*) > 1
"""

MULTI_HEADING_TEAMS_SQL = """
SELECT name, count(DISTINCT country) AS n_countries, list_sort(list_distinct(list(country))) AS countries
FROM wh_teams GROUP BY name HAVING count(DISTINCT country) > 1
"""

WAREHOUSE_AUDIT_SQL = """
WITH b AS (SELECT min(CAST(start_time AS DATE)) AS lo, max(CAST(start_time AS DATE)) AS hi FROM wh_matches)
SELECT 'null' AS "check", 'events' AS tbl, c AS col, coalesce(CAST(event_id AS VARCHAR), '') AS item, CAST(1 AS BIGINT) AS n
FROM (SELECT event_id, 'event_id' AS c FROM wh_matches WHERE event_id IS NULL
      UNION ALL SELECT event_id, 'start_time' FROM wh_matches WHERE start_time IS NULL
      UNION ALL SELECT event_id, 'home_id' FROM wh_matches WHERE home_id IS NULL
      UNION ALL SELECT event_id, 'away_id' FROM wh_matches WHERE away_id IS NULL
      UNION ALL SELECT event_id, 'competition_id' FROM wh_matches WHERE competition_id IS NULL)
UNION ALL
SELECT 'null', 'competitions', c, coalesce(CAST(competition_id AS VARCHAR), ''), 1
FROM (SELECT competition_id, 'competition_id' AS c FROM wh_competitions WHERE competition_id IS NULL
      UNION ALL SELECT competition_id, 'name' FROM wh_competitions WHERE name IS NULL
      UNION ALL SELECT competition_id, 'country' FROM wh_competitions WHERE country IS NULL)
UNION ALL
SELECT 'null', 'teams', c, coalesce(CAST(team_id AS VARCHAR), ''), 1
FROM (SELECT team_id, 'team_id' AS c FROM wh_teams WHERE team_id IS NULL
      UNION ALL SELECT team_id, 'name' FROM wh_teams WHERE name IS NULL
      UNION ALL SELECT team_id, 'country' FROM wh_teams WHERE country IS NULL)
UNION ALL
SELECT 'duplicate_id', 'events', 'event_id', CAST(event_id AS VARCHAR), count(*) FROM wh_matches
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_id', 'competitions', 'competition_id', CAST(competition_id AS VARCHAR), count(*) FROM wh_competitions
WHERE competition_id IS NOT NULL GROUP BY competition_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_id', 'teams', 'team_id', CAST(team_id AS VARCHAR), count(*) FROM wh_teams
WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan', 'events', 'competition_id', CAST(event_id AS VARCHAR), 1 FROM wh_matches
WHERE event_id IS NOT NULL AND competition_id IS NOT NULL
  AND competition_id NOT IN (SELECT competition_id FROM wh_competitions WHERE competition_id IS NOT NULL)
UNION ALL
SELECT 'orphan', 'events', 'home_id', CAST(event_id AS VARCHAR), 1 FROM wh_matches
WHERE event_id IS NOT NULL AND home_id IS NOT NULL AND home_id NOT IN (SELECT team_id FROM wh_teams WHERE team_id IS NOT NULL)
UNION ALL
SELECT 'orphan', 'events', 'away_id', CAST(event_id AS VARCHAR), 1 FROM wh_matches
WHERE event_id IS NOT NULL AND away_id IS NOT NULL AND away_id NOT IN (SELECT team_id FROM wh_teams WHERE team_id IS NOT NULL)
UNION ALL
SELECT 'duplicate_natural_key', 'competitions', 'name,country', name || '|' || country, count(DISTINCT competition_id)
FROM wh_competitions WHERE name IS NOT NULL AND country IS NOT NULL GROUP BY name, country HAVING count(DISTINCT competition_id) > 1
UNION ALL
SELECT 'duplicate_natural_key', 'teams', 'name,country', name || '|' || country, count(DISTINCT team_id)
FROM wh_teams WHERE name IS NOT NULL AND country IS NOT NULL GROUP BY name, country HAVING count(DISTINCT team_id) > 1
UNION ALL
SELECT 'missing_day', 'events', 'start_time', strftime(CAST(d AS DATE), '%Y-%m-%d'), 1
FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT CAST(start_time AS DATE) FROM wh_matches WHERE start_time IS NOT NULL)
"""
