"""Quality rules whose thresholds follow the documents of each language and source.

Measures are counted for every whole text. For each (language, source) group,
quantile sketches of the measures' rates give thresholds: a document fails if
a rate lies far outside the middle half of its group. Medians and the narrower
side of the middle half decide, so junk on one side moves no threshold much
until it is half of a group. A few documents say little about their group, so
its values are blended with those of its language and of all documents, the
more the fewer it has. Sketches merge, so each task sends one small summary
per group, however many documents it has.
A few fixed base rules catch texts that no group should hold.

Everything is built from DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchstar.session import new_work_folder

SPACE = r"[\x20\x09-\x0D]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of a text's words

# Rates with the least spread that counts as one, so that a group of equal values rejects no near neighbour.
# That of repeats keeps the limit of a group without any below the base rule.
RATES = {"symbols": 0.05, "repeats": 0.09, "dup_lines": 0.1, "word_length": 0.5}
REACH = 4.0  # spreads between quartiles that a rate may lie outside them
HALF_SAY = 20  # documents from which a group's own values count for half or more of its thresholds
BROADCAST_GROUPS = 100_000  # thresholds of up to so many groups (about 10 MB) are sent to every task
ACCURACY = 1000  # of the sketches: ranks are off by at most rows / ACCURACY


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the columns of ``MEASURES`` and ``n_lines``; a null text counts as empty.

    Words are what stands between ASCII white space, ``word_chars`` their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines
    with a word, ``n_dup_lines`` those that equal an earlier line, and ``n_repeat_words`` the
    words inside three-word windows that occur twice or more.
    """
    names = docs.columns
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": F.array_remove(F.split(text, f"{SPACE}+"), ""), "_lines": lines})
    # Windows by the hash of their words; the last two places start none.
    out = out.withColumn(
        "_windows",
        F.slice(
            F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
            F.lit(1),
            F.greatest(F.size("_words") - 2, F.lit(0)),
        ),
    )
    out = out.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def again(x: Column, k: Column) -> Column:
        near = [F.get("_sorted", k + step)["h"] for step in (-1, 1)]
        return near[0].eqNullSafe(x["h"]) | near[1].eqNullSafe(x["h"])

    # Places where a repeated window starts, in order; each adds the words that the one before did not cover.
    starts = F.array_sort(F.transform(F.filter("_sorted", again), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(
            (i + 3).alias("end"), (acc["n"] + i + 3 - F.greatest(i, acc["end"])).alias("n")
        ),
        lambda acc: acc["n"],
    )
    return out.select(
        *names,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
    )


def base_failed() -> Column:
    """Whether a measured text fails the fixed rules."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "repeats": F.col("n_repeat_words") / words,
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / words,
    }


def summaries(measured: DataFrame) -> DataFrame:
    """Count, middle and spread of every rate, per (lang, source), per lang and for all documents.

    ``level`` is 0, 1 and 3 for these. Only documents that pass the base rules
    count. Null groups are groups. The spread is twice the narrower side of the
    middle half, which equals the distance of the quartiles where both sides are alike.
    """
    rated = measured.where(~base_failed()).select("lang", "source", *[rate.alias(name) for name, rate in _rates().items()])
    found = rated.rollup("lang", "source").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(name, [0.25, 0.5, 0.75], ACCURACY).alias(name) for name in RATES],
    )
    values = []
    for name in RATES:
        low, middle, high = (F.col(name)[k] for k in range(3))
        values += [middle.alias(f"mid_{name}"), (2 * F.least(middle - low, high - middle)).alias(f"spread_{name}")]
    return found.select("lang", "source", "level", "n", *values)


def thresholds(found: DataFrame) -> DataFrame:
    """Per (_lang, _source) of stored summaries: the lowest and highest accepted value of every rate, as low_* and high_*."""
    own, lang, every = (
        found.where(F.col("level") == level).select(*[F.col(name).alias(f"{label}_{name}") for name in found.columns])
        for label, level in (("own", 0), ("lang", 1), ("all", 3))
    )
    joined = own.join(lang, F.col("own_lang").eqNullSafe(F.col("lang_lang"))).crossJoin(F.broadcast(every))

    def blended(name: str) -> Column:
        out = F.col(f"all_{name}")
        for label in ("lang", "own"):
            n = F.col(f"{label}_n").cast("double")
            out += (F.col(f"{label}_{name}") - out) * n * n / (n * n + HALF_SAY**2)
        return out

    limits = []
    for name, least in RATES.items():
        middle, spread = blended(f"mid_{name}"), blended(f"spread_{name}")
        reach = spread / 2 + REACH * F.greatest(spread, F.lit(least))
        limits += [(middle - reach).alias(f"low_{name}"), (middle + reach).alias(f"high_{name}")]
    return joined.select(F.col("own_lang").alias("_lang"), F.col("own_source").alias("_source"), *limits)


def judged(measured: DataFrame, folder: str) -> DataFrame:
    """Add base_failed and kept to measured documents.

    ``measured`` is read twice, so it should be a stored table; summaries are
    stored in the new ``folder``. Their groups are counted: up to a bound they
    are broadcast, so that texts stay where they are, and beyond it joined by a
    shuffle. Columns of the documents keep their names and order.
    """
    summaries(measured).write.parquet(folder)
    found = measured.sparkSession.read.parquet(folder)
    limits = thresholds(found)
    if found.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    joined = measured.join(
        limits,
        measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"]),
        "left",
    )
    inside = F.lit(True)
    for name, rate in _rates().items():
        inside &= rate.between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    return joined.select(
        *measured.columns,
        base_failed().alias("base_failed"),
        (~base_failed() & F.coalesce(inside, F.lit(False))).alias("kept"),
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed and kept.

    ``docs`` has doc_id, text, lang and source; other columns are ignored.
    Repeated rows are judged one by one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "quality")
    with_measures(docs.select("doc_id", "lang", "source", "text")).drop("text").write.parquet(f"{folder}/measured")
    return judged(spark.read.parquet(f"{folder}/measured"), f"{folder}/summaries").drop("lang", "source", "n_lines")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with.

    Measures are stored beside the documents, so each text is measured once.
    """
    spark, names = docs.sparkSession, docs.columns
    folder = new_work_folder(spark, "quality")
    own = docs.select(*[F.col(f"`{name}`").alias(f"doc_{k}") for k, name in enumerate(names)])
    place = {name: f"doc_{names.index(name)}" for name in ("text", "lang", "source")}
    with_measures(own.withColumns({name: F.col(at) for name, at in place.items()})).drop("text").write.parquet(f"{folder}/measured")
    return judged(spark.read.parquet(f"{folder}/measured"), f"{folder}/summaries").where("kept").select(
        *[F.col(f"doc_{k}").alias(name) for k, name in enumerate(names)]
    )
