"""Removing lines that repeat an earlier line of the corpus, word for word or but for one word.

The earliest line stays: the one with the smallest doc_id, then line number.

Lines within one word of each other are found by a deletion-neighbourhood
join. A line's variants are what is left of it when one word is taken out, as
hashed keys. Two lines of equal length are within one word if they share the
variant of the same place, and a line is one word shorter than another if it
equals one of its variants. A changed word leaves one half of a line as it is,
so only lines that share a half with another line emit variants. Groups of
equal keys are reduced to their earliest line, never to pairs, and the words
of what they link are compared before a line goes.

Everything is built from DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchstar.session import new_work_folder, stored

LEAST_WORDS = 3  # shorter lines carry too little to be called copies
NEAR_WORDS = 10  # from this length on, one word may differ

SPACE = r"[\x20\x09-\x0D]+"
PLACE = ("doc", "text_key", "line_no")  # orders lines; equal only for rows that repeat a whole document


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, SPACE), "")


def _keys() -> list[Column]:
    """The document's own key: doc_id (null last) and the hash of its text."""
    return [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("text").alias("text_key")]


def _halves() -> list[Column]:
    """Hashes of both halves of a line, cut as for its own length and as for one word less."""
    n = F.size("words")
    out = []
    for length in (n, n - 1):
        head = F.floor(length / 2).cast("int")
        out += [
            F.xxhash64(F.lit("head"), length, F.slice("words", F.lit(1), head)),
            F.xxhash64(F.lit("tail"), length, F.slice("words", n - (length - head) + 1, length - head)),
        ]
    return out


def _lines(docs: DataFrame) -> DataFrame:
    """Place, hash and half keys of every line with enough words."""
    lines = docs.select(*_keys(), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # Exploding a list of one or none filters without splitting the line twice.
    enough = F.filter(F.array(_words(F.col("line"))), lambda words: F.size(words) >= LEAST_WORDS)
    lines = lines.select(*PLACE, F.explode(enough).alias("words"))
    halves = F.when(F.size("words") >= NEAR_WORDS, F.array(*_halves()))
    return lines.select(*PLACE, F.xxhash64("words").alias("line"), halves.alias("halves"))


def _variants(candidates: DataFrame) -> DataFrame:
    """(line, key, whole): the keys of every candidate's variants, and of the line as it is."""
    # Hashes of words at their place, and one place further left, combined by exclusive or.
    own = Window.partitionBy("line")
    until = own.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    words = candidates.select("line", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    words = words.withColumns({"here": F.xxhash64("word", "at"), "left": F.xxhash64("word", F.col("at") - 1)})
    words = words.select(
        "line", "n", "at", "here",
        F.bit_xor("here").over(own).alias("all"),
        F.bit_xor("here").over(until).alias("before"),
        F.bit_xor("left").over(own).bitwiseXOR(F.bit_xor("left").over(until)).alias("after"),
    )
    changed = F.xxhash64(F.lit("changed"), "n", "at", F.col("all").bitwiseXOR(F.col("here")))
    shorter = F.xxhash64(
        F.lit("missing"), F.col("n") - 1, F.col("before").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("after"))
    )
    whole = F.when(F.col("at") == 0, F.xxhash64(F.lit("missing"), "n", "all"))
    keys = F.array(
        F.struct(changed.alias("key"), F.lit(None).cast("boolean").alias("whole")),
        F.struct(shorter.alias("key"), F.lit(False).alias("whole")),
        F.struct(whole.alias("key"), F.lit(True).alias("whole")),
    )
    return words.select("line", F.inline(keys)).where("key is not null")


def _one_word_apart(a: str, b: str) -> Column:
    """Whether two word lists differ by one changed, added or missing word."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = [
        F.slice(x, first + (F.size(x) >= F.size(y)).cast("int"), F.size(x) + 1) for x, y in ((a, b), (b, a))
    ]
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (rest[0] == rest[1])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, text_key, line_no) of every line that repeats an earlier one.

    Words are what stands between ASCII white space; other differences in
    white space do not count. Lines of under three words never repeat. Null
    texts have no lines, and null ids come last.
    """
    folder = new_work_folder(docs.sparkSession, "lines")

    def kept(table: DataFrame, name: str) -> DataFrame:
        return stored(table, f"{folder}/{name}")

    lines = kept(_lines(docs), "lines")
    texts = kept(
        lines.groupBy("line", "halves").agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("n")), "texts"
    )

    # Different lines that share a half, with their words.
    cut = texts.select("line", F.explode("halves").alias("half"))
    shared = cut.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    near = texts.join(cut.join(shared, "half").select("line").distinct(), "line").select("line", "first", "first.*")
    candidates = near.join(docs.select(*_keys(), "text"), ["doc", "text_key"]).select(
        "line", "first", _words(F.get(F.split("text", "\n"), F.col("line_no"))).alias("words")
    )
    candidates = kept(candidates.dropDuplicates(["line"]), "candidates")

    # Of each key that several lines have: the earliest with a variant of that key, and the earliest that is it.
    variants = kept(_variants(candidates), "variants")
    several = variants.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    linked = kept(variants.join(several, "key").join(candidates.select("line", "first"), "line"), "linked")
    place = F.struct("first", "line")
    groups = linked.groupBy("key").agg(
        F.min(F.when(F.col("whole").isNull(), place)).alias("changed"),
        F.min(F.when(F.col("whole"), place)).alias("whole_line"),
        F.min(F.when(~F.col("whole"), place)).alias("variant"),
    )
    earlier = F.when(F.col("whole").isNull(), F.col("changed")).when(F.col("whole"), F.col("variant")).otherwise(F.col("whole_line"))
    pairs = linked.join(groups, "key").select("line", "first", earlier.alias("to")).where("to.first < first")
    pairs = pairs.select("line", F.col("to.line").alias("to")).distinct()
    words = candidates.select("line", "words")
    checked = pairs.join(words, "line").join(words.select(F.col("line").alias("to"), F.col("words").alias("to_words")), "to")
    checked = checked.where(_one_word_apart("words", "to_words")).select("line", F.lit(True).alias("near")).distinct()

    again = kept(texts.join(checked, "line", "left").where("n > 1 or near").select("line", "first", "near"), "again")
    return lines.join(again, "line").where(F.col("near") | (F.struct(*PLACE) != F.col("first"))).select(*PLACE)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that repeat an earlier one, plus n_removed.

    A document that had words and keeps none is a copy and goes. Texts without
    repeated lines, null ones too, stay as they are. Columns keep their order.
    """
    gone = repeated_lines(docs).groupBy("doc", "text_key").agg(F.collect_set("line_no").alias("_gone"))
    # Columns go by their position meanwhile, so that no name can clash.
    own = {name: f"own_{k}" for k, name in enumerate(docs.columns)}
    keyed = docs.select(*_keys(), *[F.col(f"`{name}`").alias(to) for name, to in own.items()])
    text = F.col(own["text"])
    joined = keyed.join(gone, ["doc", "text_key"], "left").withColumn(
        "_lines", F.when(F.col("_gone").isNotNull(), F.split(text, "\n"))
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    kept = F.when(F.col("_gone").isNull(), text).otherwise(
        F.array_join(F.transform(stay, lambda k: F.get("_lines", k)), "\n")
    )
    some = F.filter(F.array(kept), lambda x: F.col("_gone").isNull() | x.rlike(r"[^\x20\x09-\x0D]"))
    out = joined.withColumn("_kept", F.explode(some))
    return out.select(
        *[F.col("_kept" if name == "text" else to).alias(name) for name, to in own.items()],
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
