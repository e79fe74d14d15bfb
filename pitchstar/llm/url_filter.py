"""URL filter: fixed rules first, then a tree of path templates learnt per host.

Each host's paths form a tree. Segments with digits, and segments that only a
small share of their branch has, are variable and become ``*``; what is left
is a template such as ``/en/*``. Sibling templates whose labelled pages are
blocked at rates that chance can explain are merged, so that rare ones borrow
from their like. Templates without labels show no likeness and are not merged;
the overall share decides them. A template is rejected if its smoothed share
of blocked labels is high. Urls that a rule decides are the labels.

Everything is built from DataFrame functions. Counts are taken per host and
template before anything is joined, so a host with most urls is no hot spot.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchstar.session import new_work_folder, stored


class Rule(NamedTuple):
    """Decides urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

LEAST_SHARE = 0.01  # of a branch's urls, from which a segment keeps its name
SAME = 2.58  # standard errors within which two blocked shares count as alike (1 in 100 by chance)
SMOOTHING = 10.0  # labels that the overall share of blocked urls counts for in every template
PURITY = 0.8  # smoothed share of blocked labels from which a template is rejected

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _parts(url: Column) -> list[Column]:
    """Host and path: what follows the first ``://`` up to ``/``, ``?`` or ``#``, then up to ``?`` or ``#``."""
    found = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return [F.translate(found[0], _UPPER, _UPPER.lower()), found[1]]


def _ruled(rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as text; null if none fits."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        out = F.when(fits, F.lit(rule.host + rule.path)).otherwise(out)
    return out


def _templates(paths: DataFrame) -> DataFrame:
    """(host, shape, template) of distinct path shapes with their number of urls ``n``."""
    nodes = paths.select("host", "shape", "n", F.posexplode("shape").alias("at", "segment"))
    nodes = nodes.withColumn("branch", F.array_join(F.slice("shape", F.lit(1), F.col("at")), "/"))
    named = nodes.groupBy("host", "branch", "segment").agg(F.sum("n").alias("own"))
    branches = named.groupBy("host", "branch").agg(F.sum("own").alias("all"))
    names = named.join(branches, ["host", "branch"]).select(
        "host", "branch", "segment", F.when(F.col("own") >= LEAST_SHARE * F.col("all"), F.col("segment")).otherwise("*").alias("name")
    )
    named_nodes = nodes.join(names, ["host", "branch", "segment"])
    return named_nodes.groupBy("host", "shape").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda x: x["name"]).alias("template")
    )


def _rejected(counts: DataFrame, overall: float) -> DataFrame:
    """Add ``rejected`` to (host, template, labels, blocked) after merging siblings that are alike."""
    # Siblings differ in the last segment that has a name.
    last = F.size("template") - F.array_position(F.reverse(F.transform("template", lambda x: x != "*")), True)
    parent = F.transform("template", lambda x, k: F.when(k == last, "*").otherwise(x))
    counts = counts.withColumn("parent", F.array_join(parent, "/"))
    pools = counts.groupBy("host", "parent").agg(F.sum("labels").alias("all"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.greatest("all", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("labels", F.lit(1)))
    # Without labels of its own, nothing says that a template is like its siblings.
    alike = (F.col("labels") > 0) & (F.abs(F.col("blocked") - share * F.col("labels")) <= SAME * error * F.col("labels"))
    counts = counts.join(pools, ["host", "parent"]).withColumn("branch", F.when(~alike, F.array_join("template", "/")).otherwise(""))
    merged = counts.groupBy("host", "parent", "branch").agg(F.sum("labels").alias("n"), F.sum("blocked").alias("n_blocked"))
    purity = (F.col("n_blocked") + SMOOTHING * overall) / (F.col("n") + SMOOTHING)
    return counts.join(merged, ["host", "parent", "branch"]).select("host", "template", (purity >= PURITY).alias("rejected"))


def url_verdicts(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (allow or block).

    ``rule`` is the longest fitting rule as host and path, and null where the
    templates decide. A null url, or one without ``://``, has an empty host and
    path, which are a template like any other. ``pages`` has page_id and url;
    other columns are ignored and repeated rows stay.
    """
    host, path = _parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", _ruled(rules))
    verdicts = {rule.host + rule.path: rule.verdict for rule in rules}
    blocked = F.col("rule").isin([rule for rule, verdict in verdicts.items() if verdict == "block"])
    segments = F.array_remove(F.split("path", "/"), "")
    shape = F.transform(segments, lambda x: F.when(x.rlike("[0-9]"), "*").otherwise(x))
    urls = urls.withColumns({"blocked": blocked.cast("long"), "shape": shape})

    paths = urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labels"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")
    )
    # Everything below needs only these counts, so the pages are read twice: here and for their verdicts.
    folder = new_work_folder(pages.sparkSession, "urls")
    paths = stored(paths, f"{folder}/paths")
    totals = paths.agg(F.sum("labels"), F.sum("blocked")).first()
    overall = totals[1] / totals[0] if totals[0] else 0.0
    templates = paths.join(_templates(paths), ["host", "shape"], "left")
    templates = stored(
        templates.withColumn("template", F.coalesce("template", F.array().cast("array<string>"))), f"{folder}/templates"
    )
    counts = templates.groupBy("host", "template").agg(F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked"))
    judged = templates.select("host", "shape", "template").join(_rejected(counts, overall), ["host", "template"])
    found = urls.join(judged.select("host", "shape", "rejected"), ["host", "shape"])
    by_rule = F.when(F.col("blocked") == 1, "block").when(F.col("blocked") == 0, "allow")
    verdict = F.coalesce(by_rule, F.when(F.col("rejected"), "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
