"""Comparison of Spark results with DuckDB results as multisets of normalised rows."""

import datetime as dt
import math

import duckdb

TABLES = ["match_files", "result_pages", "wh_competitions", "wh_teams", "wh_matches"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def same_multiset(a, b):
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)


def most_joined_rows(df):
    """Runs ``df`` and gives the number of rows that its largest join made."""
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan that ran is not the one shown
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.executeCollect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    most, nodes = 0, [plan]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
        if "Join" in node.nodeName():
            most = max(most, node.metrics().apply("numOutputRows").value())
    return most
