"""Analytical queries over a stored star of competitions, teams and match facts.

All of them are declarative DataFrame plans: filters on ``start_time`` and on
dimension columns reach the Parquet scans, the small dimension sides are
joined by whatever strategy AQE finds for their measured size (no forced
broadcast, since ``teams`` grows with the data), and every aggregation runs
partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchstar.functions.calendar import (
    calendar_parts,
    date_spine_between,
    day_range,
    month_range,
    ntz_from_micros,
    ntz_micros,
    season_of,
    weekday_sunday0,
)


def named_matches(events: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """Facts joined to their competition and both teams; facts with a broken reference drop out."""
    c = competitions.select("competition_id", F.col("name").alias("competition"), "country")
    h = teams.select(F.col("team_id").alias("home_id"), F.col("name").alias("home"))
    a = teams.select(F.col("team_id").alias("away_id"), F.col("name").alias("away"))
    return (
        events.join(c, "competition_id")
        .join(h, "home_id")
        .join(a, "away_id")
    )


def wide_matches(events: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """Readable match list: every fact with competition, country and team names."""
    return named_matches(events, competitions, teams).select(
        "event_id", "start_time", "competition", "country", "home", "away"
    )


def matches_in_month(
    events: DataFrame, competitions: DataFrame, teams: DataFrame, name: str, year: int, month: int
) -> DataFrame:
    """One competition name's matches (any country) in a calendar month, in kick-off order.

    The month is a half-open range on ``start_time`` so it is pushed into the
    fact scan; the name filter is pushed into the competition scan.
    """
    lo, hi = month_range(year, month)
    facts = events.where((F.col("start_time") >= lo) & (F.col("start_time") < hi))
    comps = competitions.where(F.col("name") == F.lit(name))
    return (
        named_matches(facts, comps, teams)
        .select("start_time", "home", "away")
        .orderBy("start_time")
    )


def day_listing(events: DataFrame, competitions: DataFrame, teams: DataFrame, day: str) -> DataFrame:
    """All matches of one calendar day in a fixed, fully specified order."""
    lo, hi = day_range(day)
    facts = events.where((F.col("start_time") >= lo) & (F.col("start_time") < hi))
    return wide_matches(facts, competitions, teams).orderBy(
        "start_time", "country", "competition", "home", "away", "event_id"
    )


def most_listed_team_name(wide: DataFrame) -> DataFrame:
    """One row: the name occurring most often as home or away (ties to the smallest)."""
    names = wide.select(F.explode(F.array("home", "away")).alias("name"))
    return names.groupBy("name").count().orderBy(F.col("count").desc(), F.col("name")).limit(1)


def team_fixtures(events: DataFrame, competitions: DataFrame, teams: DataFrame, name: str | None) -> DataFrame:
    """Every match of one club name, as home or away, with opponent and role.

    The club's ids select the facts before competition and opponent are joined.
    Without a ``name`` the one in most matches is taken.
    """
    if name is None:
        most = most_listed_team_name(wide_matches(events, competitions, teams)).first()
        name = most and most["name"]  # None for an empty table, which has no fixtures
    sides = events.select(
        "event_id",
        "start_time",
        "competition_id",
        F.inline(
            F.array(
                F.struct(F.lit("home").alias("role"), F.col("home_id").alias("team_id"), F.col("away_id").alias("_opponent")),
                F.struct(F.lit("away").alias("role"), F.col("away_id").alias("team_id"), F.col("home_id").alias("_opponent")),
            )
        ),
    )
    own = teams.where(F.col("name") == F.lit(name)).select("team_id")
    opponents = teams.select(F.col("team_id").alias("_opponent"), F.col("name").alias("opponent"))
    comps = competitions.select("competition_id", F.col("name").alias("competition"), "country")
    return (
        sides.join(own, "team_id")
        .join(comps, "competition_id")
        .join(opponents, "_opponent")
        .select("event_id", "start_time", "competition", "country", "role", "opponent")
        .orderBy("start_time")
    )


def head_to_head(events: DataFrame) -> DataFrame:
    """Meetings per unordered team pair: count, home count of the smaller id, first and last."""
    e = events.where(F.col("home_id") != F.col("away_id"))
    a = F.least("home_id", "away_id")
    b = F.greatest("home_id", "away_id")
    return (
        e.select(
            a.alias("team_a"),
            b.alias("team_b"),
            (F.col("home_id") == a).cast("long").alias("_a_home"),
            "start_time",
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("_a_home").cast("long").alias("a_home"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def competition_month_counts(events: DataFrame, competitions: DataFrame) -> DataFrame:
    """Stored matches per competition and calendar month.

    The facts are counted per (competition_id, year, month) first, so the join
    to the competition dimension sees one row per group, not per fact.
    """
    counts = (
        events.select("competition_id", F.year("start_time").alias("year"), F.month("start_time").alias("month"))
        .groupBy("competition_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.join(competitions.select("competition_id", "name", "country"), "competition_id").select(
        "competition_id", "name", "country", F.col("year").cast("int"), F.col("month").cast("int"), "n"
    )


def kickoff_profile(events: DataFrame) -> DataFrame:
    """Matches per weekday (0 = Sunday) and kick-off hour."""
    return (
        events.select(weekday_sunday0(F.col("start_time")).alias("weekday"), F.hour("start_time").cast("int").alias("hour"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def busiest_competitions(events: DataFrame, competitions: DataFrame, top: int = 5) -> DataFrame:
    """Per calendar year the ``top`` competitions by stored matches (ties by id).

    The ranking window runs over the per-(year, competition) counts, a table
    bounded by years times competitions, never over facts.
    """
    counts = (
        events.select(F.year("start_time").cast("int").alias("year"), "competition_id")
        .groupBy("year", "competition_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(competitions.select("competition_id", "name", "country"), "competition_id")
    )
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("competition_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("year", "rank", "competition_id", "name", "country", "n")
    )


def appearances(events: DataFrame) -> DataFrame:
    """One row per (team, fact) the team plays in; a self-match gives one row."""
    return events.select(
        "event_id",
        "start_time",
        "competition_id",
        F.explode(F.array_distinct(F.array("home_id", "away_id"))).alias("team_id"),
    )


def team_activity_span(events: DataFrame) -> DataFrame:
    """Per team: facts, first and last kick-off and the longest break between match days.

    Appearances are reduced to distinct (team, day) before the gap window, so
    the window's sort per team is over match days, not facts.
    """
    app = appearances(events)
    totals = app.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start")
    )
    days = app.select("team_id", F.to_date("start_time").alias("day")).distinct()
    w = Window.partitionBy("team_id").orderBy("day")
    gaps = (
        days.withColumn("_gap", F.datediff(F.col("day"), F.lag("day").over(w)))
        .groupBy("team_id")
        .agg(F.max("_gap").cast("int").alias("longest_gap_days"))
    )
    return totals.join(gaps, "team_id").select("team_id", "n", "first_start", "last_start", "longest_gap_days")


def concurrent_matches(events: DataFrame, duration_minutes: int = 120) -> DataFrame:
    """Matches in play at each whole quarter hour.

    A fact covers the quarter hours t with start <= t < start + duration. The
    facts are first counted per distinct start_time, so each kick-off time is
    expanded once into at most duration / 15 instants, whatever its number of
    facts. Arithmetic is on wall-clock microseconds, so no time zone applies.
    """
    quarter = 15 * 60 * 1_000_000
    starts = events.groupBy("start_time").agg(F.count(F.lit(1)).alias("_n"))
    us = ntz_micros(F.col("start_time"))
    first_q = F.ceil(us / F.lit(quarter)).cast("long") * F.lit(quarter)
    end_excl = us + F.lit(duration_minutes * 60 * 1_000_000)
    n_q = F.ceil((end_excl - first_q) / F.lit(quarter)).cast("int")
    expanded = starts.select(
        "_n",
        first_q.alias("_first"),
        F.explode(F.when(n_q > 0, F.sequence(F.lit(0), n_q - 1)).otherwise(F.array().cast("array<int>"))).alias("_k"),
    )
    instant = ntz_from_micros(F.col("_first") + F.col("_k").cast("long") * F.lit(quarter))
    return expanded.select(instant.alias("instant"), "_n").groupBy("instant").agg(F.sum("_n").cast("long").alias("n"))


def competition_team_counts(events: DataFrame) -> DataFrame:
    """Distinct teams and facts per competition id, orphans included."""
    facts = events.groupBy("competition_id").agg(F.count(F.lit(1)).alias("n"))
    teams = (
        events.select("competition_id", F.explode(F.array("home_id", "away_id")).alias("team_id"))
        .distinct()
        .groupBy("competition_id")
        .agg(F.count(F.lit(1)).alias("teams"))
    )
    return facts.join(teams, "competition_id").select("competition_id", "teams", "n")


def team_rest_days(events: DataFrame) -> DataFrame:
    """For each team appearance, the previous strictly earlier kick-off and the days since.

    Appearances are first reduced to distinct (team, kick-off) pairs, which
    Spark aggregates partially before the shuffle, so a team with a great
    many facts (or repeated facts) sends one row per kick-off time. The lag
    window then runs over those distinct times, and facts that tie on
    start_time share their ``prev_start`` when joined back.
    """
    app = appearances(events)
    times = app.select("team_id", "start_time").distinct()
    w = Window.partitionBy("team_id").orderBy("start_time")
    prev = times.withColumn("prev_start", F.lag("start_time").over(w))
    return app.join(prev, ["team_id", "start_time"]).select(
        "team_id",
        "event_id",
        "start_time",
        "prev_start",
        F.datediff(F.to_date("start_time"), F.to_date("prev_start")).cast("int").alias("rest_days"),
    )


def competition_seasons(events: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per competition and season (1 July - 30 June): first and last day, matches, teams."""
    e = events.withColumn("season", season_of(F.col("start_time")))
    base = e.groupBy("competition_id", "season").agg(
        F.min(F.to_date("start_time")).alias("first_day"),
        F.max(F.to_date("start_time")).alias("last_day"),
        F.count(F.lit(1)).alias("matches"),
    )
    teams = (
        e.select("competition_id", "season", F.explode(F.array("home_id", "away_id")).alias("team_id"))
        .distinct()
        .groupBy("competition_id", "season")
        .agg(F.count(F.lit(1)).alias("teams"))
    )
    comps = competitions.groupBy("competition_id").agg(F.min("name").alias("name"), F.min("country").alias("country"))
    return (
        base.join(teams, ["competition_id", "season"])
        .join(comps, "competition_id", "left")
        .select("competition_id", "season", "name", "country", "first_day", "last_day", "matches", "teams")
    )


def rolling_week_counts(events: DataFrame) -> DataFrame:
    """Per competition and match day, that day's facts and those of the 7 days ending it.

    Facts are first counted per (competition, day); the range window then
    runs over days, keyed by day number, so empty days still occupy the frame.
    """
    daily = (
        events.select("competition_id", F.to_date("start_time").alias("day"))
        .groupBy("competition_id", "day")
        .agg(F.count(F.lit(1)).alias("day_matches"))
        .withColumn("_dn", F.unix_date(F.col("day")))
    )
    w = Window.partitionBy("competition_id").orderBy("_dn").rangeBetween(-6, 0)
    return daily.withColumn("week_matches", F.sum("day_matches").over(w).cast("long")).select(
        "competition_id", "day", "day_matches", "week_matches"
    )


def match_days(events: DataFrame) -> DataFrame:
    """Facts per calendar day of kick-off, in day order."""
    return (
        events.select(F.to_date("start_time").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("day")
    )


def match_date_bounds(events: DataFrame) -> DataFrame:
    """First and last match day and the number of days between them, inclusive."""
    b = events.agg(F.min(F.to_date("start_time")).alias("first_day"), F.max(F.to_date("start_time")).alias("last_day"))
    return b.withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("int"))


def missing_match_days(events: DataFrame) -> DataFrame:
    """Days between the first and last match day on which no fact starts.

    The calendar spine is generated from the one-row bounds, so its size is
    the number of days in the range, and the anti-join against the distinct
    match days is a hash join over two day-sized tables.
    """
    seen = events.select(F.to_date("start_time").alias("day")).distinct()
    spine = date_spine_between(match_date_bounds(events), "first_day", "last_day")
    return spine.join(seen, "day", "left_anti")


def times_dim(events: DataFrame) -> DataFrame:
    """One row per distinct kick-off time with its calendar parts."""
    return events.select("start_time").distinct().select("start_time", *calendar_parts(F.col("start_time")))


# DuckDB statements of what the analytics return, over views named after the
# stored tables (wh_matches, wh_competitions, wh_teams); used as test oracles.

_WIDE_SQL = """
SELECT m.event_id, m.start_time, c.name AS competition, c.country, h.name AS home, a.name AS away
FROM wh_matches m
JOIN wh_competitions c ON c.competition_id = m.competition_id
JOIN wh_teams h ON h.team_id = m.home_id
JOIN wh_teams a ON a.team_id = m.away_id
"""

WIDE_MATCHES_SQL = _WIDE_SQL

MATCHES_IN_MONTH_SQL = f"""
SELECT start_time, home, away FROM ({_WIDE_SQL}) w
WHERE competition = 'Champions League' AND year(start_time) = 2021 AND month(start_time) = 5
ORDER BY start_time
"""

DAY_LISTING_SQL = f"""
SELECT * FROM ({_WIDE_SQL}) w
WHERE CAST(start_time AS DATE) = DATE '2019-05-04'
ORDER BY start_time, country, competition, home, away, event_id
"""

TEAM_FIXTURES_SQL = f"""
WITH w AS ({_WIDE_SQL}),
names AS (SELECT home AS n FROM w UNION ALL SELECT away FROM w),
top AS (SELECT n FROM names GROUP BY n ORDER BY count(*) DESC, n LIMIT 1)
SELECT event_id, start_time, competition, country, 'home' AS role, away AS opponent FROM w WHERE home = (SELECT n FROM top)
UNION ALL
SELECT event_id, start_time, competition, country, 'away' AS role, home AS opponent FROM w WHERE away = (SELECT n FROM top)
ORDER BY start_time
"""

HEAD_TO_HEAD_SQL = """
SELECT least(home_id, away_id) AS team_a, greatest(home_id, away_id) AS team_b, count(*) AS n,
       CAST(sum(CASE WHEN home_id < away_id THEN 1 ELSE 0 END) AS BIGINT) AS a_home,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM wh_matches WHERE home_id <> away_id
GROUP BY 1, 2
"""

COMPETITION_MONTH_COUNTS_SQL = """
SELECT m.competition_id, c.name, c.country, CAST(year(start_time) AS INT) AS year,
       CAST(month(start_time) AS INT) AS month, count(*) AS n
FROM wh_matches m JOIN wh_competitions c ON c.competition_id = m.competition_id
GROUP BY m.competition_id, c.name, c.country, year(start_time), month(start_time)
"""

KICKOFF_PROFILE_SQL = """
SELECT CAST(dayofweek(start_time) AS INT) AS weekday, CAST(hour(start_time) AS INT) AS hour, count(*) AS n
FROM wh_matches GROUP BY 1, 2
"""

BUSIEST_COMPETITIONS_SQL = """
WITH cnt AS (
  SELECT CAST(year(start_time) AS INT) AS year, competition_id, count(*) AS n
  FROM wh_matches WHERE competition_id IN (SELECT competition_id FROM wh_competitions)
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, competition_id) AS INT) AS rank FROM cnt)
SELECT r.year, r.rank, r.competition_id, c.name, c.country, r.n
FROM r JOIN wh_competitions c ON c.competition_id = r.competition_id WHERE r.rank <= 5
"""

_APPEARANCES_SQL = """
SELECT home_id AS team_id, event_id, start_time FROM wh_matches
UNION SELECT away_id AS team_id, event_id, start_time FROM wh_matches
"""

TEAM_ACTIVITY_SPAN_SQL = f"""
WITH app AS ({_APPEARANCES_SQL}),
days AS (SELECT DISTINCT team_id, CAST(start_time AS DATE) AS d FROM app),
gaps AS (SELECT team_id, d - lag(d) OVER (PARTITION BY team_id ORDER BY d) AS g FROM days)
SELECT a.team_id, count(*) AS n, min(start_time) AS first_start, max(start_time) AS last_start,
       (SELECT CAST(max(g) AS INT) FROM gaps WHERE gaps.team_id = a.team_id) AS longest_gap_days
FROM app a GROUP BY a.team_id
"""

CONCURRENT_MATCHES_SQL = """
WITH q AS (
  SELECT start_time,
         time_bucket(INTERVAL 15 MINUTE, start_time)
           + CASE WHEN time_bucket(INTERVAL 15 MINUTE, start_time) = start_time THEN INTERVAL 0 MINUTE
                  ELSE INTERVAL 15 MINUTE END AS first_q
  FROM wh_matches)
SELECT CAST(instant AS TIMESTAMP) AS instant, count(*) AS n
FROM (SELECT unnest(generate_series(first_q, start_time + INTERVAL 119 MINUTE + INTERVAL 59 SECOND,
                                     INTERVAL 15 MINUTE)) AS instant
      FROM q WHERE first_q < start_time + INTERVAL 120 MINUTE)
GROUP BY 1
"""

COMPETITION_TEAM_COUNTS_SQL = """
WITH t AS (SELECT competition_id, home_id AS id FROM wh_matches UNION SELECT competition_id, away_id FROM wh_matches)
SELECT f.competition_id, (SELECT count(*) FROM t WHERE t.competition_id = f.competition_id) AS teams, f.n
FROM (SELECT competition_id, count(*) AS n FROM wh_matches GROUP BY 1) f
"""

TEAM_REST_DAYS_SQL = f"""
WITH app AS ({_APPEARANCES_SQL}),
prev AS (
  SELECT a.team_id, a.event_id, a.start_time, max(b.start_time) AS prev_start
  FROM app a LEFT JOIN app b ON b.team_id = a.team_id AND b.start_time < a.start_time
  GROUP BY a.team_id, a.event_id, a.start_time)
SELECT team_id, event_id, start_time, prev_start,
       CAST(CAST(start_time AS DATE) - CAST(prev_start AS DATE) AS INT) AS rest_days
FROM prev
"""

COMPETITION_SEASONS_SQL = """
WITH e AS (
  SELECT *, CAST(CASE WHEN month(start_time) >= 7 THEN year(start_time) ELSE year(start_time) - 1 END AS INT) AS season
  FROM wh_matches),
t AS (SELECT competition_id, season, home_id AS id FROM e UNION SELECT competition_id, season, away_id FROM e),
b AS (SELECT competition_id, season, min(CAST(start_time AS DATE)) AS first_day, max(CAST(start_time AS DATE)) AS last_day,
             count(*) AS matches FROM e GROUP BY 1, 2),
tc AS (SELECT competition_id, season, count(*) AS teams FROM t GROUP BY 1, 2)
SELECT b.competition_id, b.season, c.name, c.country, b.first_day, b.last_day, b.matches, tc.teams
FROM b JOIN tc ON tc.competition_id = b.competition_id AND tc.season = b.season
LEFT JOIN wh_competitions c ON c.competition_id = b.competition_id
"""

ROLLING_WEEK_COUNTS_SQL = """
WITH d AS (SELECT competition_id, CAST(start_time AS DATE) AS day, count(*) AS day_matches FROM wh_matches GROUP BY 1, 2)
SELECT a.competition_id, a.day, a.day_matches, CAST(sum(b.day_matches) AS BIGINT) AS week_matches
FROM d a JOIN d b ON b.competition_id = a.competition_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.competition_id, a.day, a.day_matches
"""

MATCH_DAYS_SQL = """
SELECT CAST(start_time AS DATE) AS day, count(*) AS n FROM wh_matches GROUP BY 1 ORDER BY 1
"""

MATCH_DATE_BOUNDS_SQL = """
SELECT min(CAST(start_time AS DATE)) AS first_day, max(CAST(start_time AS DATE)) AS last_day,
       CAST(max(CAST(start_time AS DATE)) - min(CAST(start_time AS DATE)) + 1 AS INT) AS days
FROM wh_matches
"""

MISSING_MATCH_DAYS_SQL = """
WITH b AS (SELECT min(CAST(start_time AS DATE)) AS lo, max(CAST(start_time AS DATE)) AS hi FROM wh_matches)
SELECT CAST(d AS DATE) AS day FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT CAST(start_time AS DATE) FROM wh_matches)
"""

TIMES_DIM_SQL = """
SELECT DISTINCT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS INT) AS weekday
FROM wh_matches
"""
