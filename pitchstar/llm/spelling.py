"""Groups of spellings: which words of a corpus differ by one letter, and which of them the others stand for.

1. Letters are hashed to a few symbols, which shortens the list of different
   words to that of different reduced words.
2. Every reduced word generates its full neighbourhood: itself and all strings
   of symbols one edit away, as hashed keys. Words within one edit of each
   other have reduced words within one edit, so joining the keys with the
   reduced vocabulary finds every pair.
3. Pairs are verified on the words as written.

The number of symbols grows slowly with the vocabulary, so that a reduced word
stands for about as many words at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchstar.session import new_work_folder

LETTERS = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
STANDS_FOR = 10  # a word is a variant of one that is so many times as frequent

BASE = 0x9E3779B97F4A7C15  # odd, so that powers of it have inverses modulo 2**64
UNBASE = pow(BASE, -1, 1 << 64)


def words_of(docs: DataFrame, at_least: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word): every run of ``at_least`` or more Latin letters, A to Z in lower case; null texts have none."""
    text = F.translate("text", UPPER, UPPER.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{at_least},}}"), 0)).alias("word"))


def symbols_for(vocabulary: int) -> int:
    """How many symbols letters are hashed to: the ninth root of the number of words, rounded up, and at least 2."""
    return max(2, math.ceil(vocabulary ** (1 / 9)))


def _reduced(words: list[str], symbols: int) -> np.ndarray:
    """A row of symbols, from 1 on, for each of these words of one length."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)
    return (letters * np.uint64(0x9E3779B1) >> np.uint64(11)) % np.uint64(symbols) + np.uint64(1)


def _sums(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and per row the hash of what stands before each place: symbols times the powers of their places."""
    powers = np.full(rows.shape[1] + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    before = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    np.cumsum(rows * powers[:-1], axis=1, dtype=np.uint64, out=before[:, 1:])
    return powers, before


def neighbourhood(rows: np.ndarray, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) arrays of each row itself and all different rows one inserted, deleted or replaced symbol away."""
    powers, before = _sums(rows)
    own = before[:, -1]
    after = own[:, None] - before
    yield np.arange(len(rows)), own
    # Of equal neighbours, only the one edited at the last possible place.
    new = np.ones(rows.shape, bool)
    new[:, :-1] = rows[:, :-1] != rows[:, 1:]
    row, at = np.nonzero(new)
    yield row, before[row, at] + after[row, at + 1] * np.uint64(UNBASE)
    for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
        row, at = np.nonzero(rows != symbol)
        yield row, own[row] + (symbol - rows[row, at]) * powers[at]
        yield row, before[row, at] + symbol * powers[at] + after[row, at] * np.uint64(BASE)
        yield np.arange(len(rows)), own + symbol * powers[-1:]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Places and words of each length, few at a time if they are long."""
    words = batch.column("word").to_pylist()
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, 100_000 // int(length))
        for k in range(0, len(places), step):
            yield places[k : k + step], [words[i] for i in places[k : k + step]]


def _with_reduced(words: DataFrame, symbols: int) -> DataFrame:
    """Add ``reduced``, the key of the word's reduced form."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for places, group in _by_length(batch):
                keys[places] = _sums(_reduced(group, symbols))[1][:, -1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], [*batch.schema.names, "reduced"])

    return words.select("word", "n").mapInArrow(add, "word string, n long, reduced long")


def _neighbours(examples: DataFrame, symbols: int) -> DataFrame:
    """(reduced, near): the keys around each reduced word, which ``word`` is an example of.

    Being neighbours is mutual, so the smaller of two keys names the pair for both.
    """

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in _by_length(batch):
                rows = _reduced(group, symbols)
                own = _sums(rows)[1][:, -1].view(np.int64)
                for row, key in neighbourhood(rows, symbols):
                    near = key.view(np.int64)
                    larger = near >= own[row]
                    yield pa.RecordBatch.from_arrays([pa.array(own[row][larger]), pa.array(near[larger])], ["reduced", "near"])

    return examples.select("word").mapInArrow(generate, "reduced long, near long")


def spelling_groups(words: DataFrame) -> DataFrame:
    """Vocabulary with the form that each word is a variant of.

    ``words`` has a row per occurrence, in column ``word``. Words of under
    seven letters or with a single occurrence are left out, as are nulls. Two
    words are near if one inserted, deleted or replaced letter tells them apart.

    - n: occurrences; n_near: near words;
    - form: the near word of largest n (of equals the first in code-point order) if it occurs
      at least ten times as often, else null; form_n: its n;
    - root: where following forms ends; the word itself if it has no form.
    """
    spark = words.sparkSession
    folder = new_work_folder(spark, "spelling")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.where(F.col("n") >= LEAST_COUNT), "counted")
    symbols = symbols_for(counted.count())
    vocabulary = stored(_with_reduced(counted, symbols), "vocabulary")
    reduced = stored(
        vocabulary.groupBy("reduced").agg(F.collect_list(F.struct("word", "n")).alias("words")), "reduced"
    )

    keys = _neighbours(reduced.select(F.col("words")[0]["word"].alias("word")), symbols)
    pairs = keys.join(reduced.select(F.col("reduced").alias("near")), "near")
    of = pairs.join(reduced, "reduced").select("near", F.col("words").alias("to"))
    both = of.join(reduced.select(F.col("reduced").alias("near"), "words"), "near")
    candidates = both.select("near", "to", F.explode("words").alias("a")).select("a", F.explode("to").alias("b"))
    near = stored(candidates.where(F.levenshtein("a.word", "b.word", 1) == 1), "near")

    each = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    ways = near.select(each.alias("x")).select("x.a.word", F.struct((-F.col("x.b.n")).alias("less"), F.col("x.b.word").alias("word")).alias("to"))
    best = ways.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("to").alias("to"))
    found = counted.join(best, "word", "left")
    frequent = -F.col("to.less") >= STANDS_FOR * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("to.word")).alias("form"), F.when(frequent, -F.col("to.less")).alias("form_n"),
        ),
        "forms",
    )

    # A form is ten times as frequent as its variant, so few steps lead to the end.
    step = found.where("form is not null").select("word", F.col("form").alias("root"))
    round_no = 0
    while True:
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = step.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, f"roots-{round_no}")
        step, round_no = moved.select("word", "root"), round_no + 1
        if moved.where("moved").isEmpty():
            break
    return found.join(step, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
