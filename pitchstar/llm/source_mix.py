"""Mixing the sources of a corpus to target weights, evenly from the first word to the last.

1. Every source gets a target: its share of all words by weight, but at most
   three times what it has. What that leaves over goes to the others.
2. Targets are cut into slots of equal length. Slot k of the mix belongs to the
   source in whose part of the cumulative targets the k-th van der Corput point
   falls, so that any stretch of the mix holds the sources in about their shares.
3. The documents of a source, shuffled by hash, form a stream that is cut into
   blocks as long as a slot. The source's slots, ranked by their place in the
   mix, take these blocks in turn and begin again after the last.

Everything is built from DataFrame functions and runs in the JVM. Summaries per
source are ordered in one task; documents, blocks and slots never are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchstar.session import new_work_folder

WEIGHTS = (5, 2, 1)
AT_MOST = 3
SLOT_WORDS = 1024
BUCKET = 8192  # documents whose places are summed up together, on average
RUN = 1 << 16  # slots that a row stands for before they are listed


class Mix(NamedTuple):
    """A mix and what it was made from.

    - documents: doc_id, source, size (words), copy (0, or more for repeated rows);
    - sources: source, words, weight, target;
    - pieces: slot (its order in the mix), doc_id, source, size, copy, from_word, n_words.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def n_words(text: str = "text") -> Column:
    """How many words, divided by ASCII white space, a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _fair_share(sources: DataFrame, at_most: int) -> float:
    """Words per weight once no target is above its limit: each round fixes the sources that reach theirs."""
    limit, share = at_most * F.col("words"), 0.0
    while True:
        full = limit < share * F.col("weight")
        row = sources.agg(
            F.sum("words").alias("all"), F.sum(F.when(full, limit)).alias("fixed"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if not row["open"] or (grown := (row["all"] - (row["fixed"] or 0)) / row["open"]) <= share:
            return share
        share = grown


def _reversed(number: Column, bits: Column | int) -> Column:
    """The number with its lowest ``bits`` bits in reverse order: van der Corput's sequence, times a power of two."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, F.lit("0"))), 2, 10).cast("long")


def _below(bound: Column, bits: int) -> Column:
    """The points below ``bound`` as classes (width, rest): those whose number leaves this rest when divided by this width.

    Each bit set in the bound stands for a range of points that begin alike, so their numbers end alike.
    """
    def leading(k: Column) -> Column:
        return F.call_function("shiftright", bound, bits - k)

    ks = F.filter(F.sequence(F.lit(1), F.lit(bits)), lambda k: leading(k) % 2 == 1)
    return F.transform(
        ks, lambda k: F.struct(F.call_function("shiftleft", F.lit(1).cast("long"), k).alias("width"), _reversed(leading(k) - 1, k).alias("rest"))
    )


def _earlier(slot: Column, classes: str) -> Column:
    """How many numbers before ``slot`` fall in these classes."""
    return F.aggregate(
        classes, F.lit(0).cast("long"), lambda n, x: n + F.call_function("div", slot - x["rest"] + x["width"] - 1, x["width"])
    )


def _slots(sources: DataFrame, slot_words: int) -> DataFrame:
    """(slot, number, block, until): which block of which source each slot takes, and where the source's target ends in it."""
    blocks = F.ceil(F.col("words") / slot_words)
    goal = F.round("target").cast("long")
    passes = F.call_function("div", goal, F.col("words"))
    needed = sources.where("words > 0").select(
        "number", "words", goal.alias("goal"), blocks.alias("blocks"),
        (passes * blocks + F.ceil((goal - passes * F.col("words")) / slot_words)).alias("slots"),
    )
    through = F.sum("slots").over(Window.orderBy("number"))
    needed = needed.select("*", (through - F.col("slots")).alias("first"), through.alias("end")).where("slots > 0")
    total = needed.agg(F.coalesce(F.max("end"), F.lit(0))).first()[0]
    bits = max(1, total.bit_length())
    needed = needed.withColumns({"below_first": _below(F.col("first"), bits), "below_end": _below(F.col("end"), bits)})
    runs = needed.select("*", F.explode(F.sequence("first", F.col("end") - 1, F.lit(RUN))).alias("run"))
    runs = runs.repartition(total // (16 * RUN) + 1, "number", "run")
    points = runs.select("*", F.explode(F.sequence("run", F.least(F.col("run") + RUN, "end") - 1)).alias("point"))
    placed = points.withColumn("slot", _reversed(F.col("point"), bits))
    ranked = placed.withColumn("rank", _earlier(F.col("slot"), "below_end") - _earlier(F.col("slot"), "below_first"))
    return ranked.select(
        "slot", "number", (F.col("rank") % F.col("blocks")).alias("block"),
        (F.col("goal") - F.call_function("div", F.col("rank"), F.col("blocks")) * F.col("words")).alias("until"),
    )


def _streams(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``number`` of the source and ``start``, each document's first word in its source's shuffled stream."""
    draw = F.xxhash64("doc_id", "size", F.lit("mix"))
    known = sources.select(F.col("source").alias("of"), "number", "documents")
    keyed = documents.where("size > 0").join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    part = F.shiftrightunsigned("draw", 11) / float(1 << 53) * F.ceil(F.col("documents") / BUCKET)
    keyed = keyed.withColumn("draw", draw).withColumn("bucket", F.floor(part)).withColumn("length", F.col("size") * F.col("copies"))
    sums = keyed.groupBy("number", "bucket").agg(F.sum("length").alias("length"))
    before = F.sum("length").over(Window.partitionBy("number").orderBy("bucket")) - F.col("length")
    inside = F.sum("length").over(Window.partitionBy("number", "bucket").orderBy("draw", "doc_id", "size")) - F.col("length")
    starts = sums.select("number", "bucket", before.alias("before"))
    return keyed.withColumn("inside", inside).join(starts, ["number", "bucket"]).withColumn("start", F.col("before") + F.col("inside"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, at_most: int = AT_MOST, slot_words: int = SLOT_WORDS) -> Mix:
    """Mix ``docs`` (doc_id, text, source) so that each source gives as many words as its target says.

    Sources in code-point order, null last, have the ``weights`` in turn, over
    and over. The mix is as long as all documents together. A document may be
    taken up to ``at_most`` times and may be divided between slots. Rows that
    repeat doc_id, source and size are documents of their own, told apart by
    ``copy``. Texts without words, null ones too, are never taken. The same
    documents always give the same mix.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "mix")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sized = docs.select("doc_id", "source", n_words().alias("size"))
    documents = stored(sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies")), "documents")

    summary = documents.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("words"), F.count(F.lit(1)).alias("documents")
    )
    numbered = summary.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights))
    sources = stored(numbered.withColumn("weight", weight), "sources")
    share = _fair_share(sources, at_most)
    sources = sources.withColumn("target", F.least((at_most * F.col("words")).cast("double"), share * F.col("weight")))

    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    placed = _streams(documents, sources).select("doc_id", "source", "size", "number", "start", each)
    placed = placed.withColumn("start", F.col("start") + F.col("copy") * F.col("size"))
    spans = F.sequence(F.floor(F.col("start") / slot_words), F.floor((F.col("start") + F.col("size") - 1) / slot_words))
    blocks = placed.select("*", F.explode(spans).alias("block"))
    begin = F.greatest("start", F.col("block") * slot_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * slot_words, "until")
    # Stored, because the plan would take what the few sources list for a small table and broadcast it.
    slots = stored(_slots(sources, slot_words), "slots")
    pieces = blocks.join(slots, ["number", "block"]).where(end > begin).select(
        "slot", "doc_id", "source", "size", "copy", (begin - F.col("start")).alias("from_word"), (end - begin).alias("n_words")
    )
    return Mix(documents.select("doc_id", "source", "size", each), sources.select("source", "words", "weight", "target"), pieces)


def words_taken(mixed: Mix) -> DataFrame:
    """Per document of a mix: doc_id, size, source_size, its source's target, and taken, the words that the mix has of it."""
    key = ["doc_id", "source", "size", "copy"]
    rows = mixed.documents.select(*key, F.lit(0).cast("long").alias("n_words")).unionByName(mixed.pieces.select(*key, "n_words"))
    taken = rows.groupBy(*key).agg(F.sum("n_words").alias("taken"))
    known = mixed.sources.withColumnsRenamed({"source": "of", "words": "source_size"})
    return taken.join(known, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target", "taken")
