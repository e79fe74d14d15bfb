"""Finding benchmark passages in documents by greedy string tiling.

Five-word windows of both sides are hashed by the same rolling scheme and
joined on equal hashes (seeds). For each document and test item that share
seeds, the longest common run of words is marked, then the next longest that
overlaps no marked words on either side, and so on. The marked share of the
item tells how much of it the document holds, in whatever order.

A bit table of fixed size over the test items' seeds drops most document
windows before the join. It only saves work: the join decides.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchstar.llm.shingles import WORDS, word_hashes, word_ngrams

COVERAGE = 0.6  # marked share of a test item's words from which a document is contaminated
FILTER_BITS = 22  # the bit table has two to this power entries, whatever the size of the benchmark


def tiles(item_seeds: list[int], doc_seeds: list[int], least: int = WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling from matching seed positions: (item word, document word, length), longest first.

    The two lists hold the item's and the document's position of every match
    of ``least`` words. Of equally long runs the first in the item, then in
    the document, is marked.
    """
    runs: list[list[int]] = []
    for shift, at in sorted({(d - i, i) for i, d in zip(item_seeds, doc_seeds)}):
        if runs and runs[-1][0] == shift and runs[-1][1] + runs[-1][2] - least + 1 == at:
            runs[-1][2] += 1
        else:
            runs.append([shift, at, least])
    waiting = [(-length, at, at + shift) for shift, at, length in runs]
    heapq.heapify(waiting)
    item_marked: set[int] = set()
    doc_marked: set[int] = set()
    out = []
    while waiting:
        length, item, doc = heapq.heappop(waiting)
        free = [k for k in range(-length) if item + k not in item_marked and doc + k not in doc_marked]
        if len(free) == -length:
            out.append((item, doc, -length))
            item_marked.update(range(item, item - length))
            doc_marked.update(range(doc, doc - length))
            continue
        start = 0  # what other tiles left of this run waits again
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= least:
                    heapq.heappush(waiting, (start - k, item + free[start], doc + free[start]))
                start = k
    return out


def ends_of_runs(places: list[int], most: int) -> list[int]:
    """Of ascending places, those within ``most`` of the begin or end of a run of successive ones.

    Where a text repeats one word, a passage that fits inside the run fits at
    its begin as well, and one that reaches beyond it lies at an end.
    """
    if len(places) <= 2 * most:
        return places
    at = np.asarray(places)
    begins = np.flatnonzero(np.diff(at, prepend=at[0] - 2) != 1)
    lengths = np.diff(np.append(begins, len(at)))
    after = np.arange(len(at)) - np.repeat(begins, lengths)
    return at[(after < most) | (np.repeat(lengths, lengths) - after <= most)].tolist()


def _seeds(table: DataFrame, filter_bits: np.ndarray | None = None) -> DataFrame:
    """(id, text_key, words, seed, places) per distinct window of each text of (id, text_key, text)."""
    sent = None if filter_bits is None else table.sparkSession.sparkContext.broadcast(filter_bits)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                seeds, edges = word_ngrams(part.column(2), fold=True)
                words = np.diff(word_hashes(part.column(2), fold=True)[1])
                doc = np.repeat(np.arange(part.num_rows), np.diff(edges))
                keep = words[doc] >= WORDS
                if sent is not None:
                    slot = seeds & np.uint64((1 << FILTER_BITS) - 1)
                    keep &= (sent.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(keep)
                order = at[np.lexsort((at, seeds[at], doc[at]))]
                first = np.ones(len(order), bool)
                first[1:] = (doc[order][1:] != doc[order][:-1]) | (seeds[order][1:] != seeds[order][:-1])
                cuts = np.flatnonzero(first)
                places = pa.ListArray.from_arrays(
                    pa.array(np.append(cuts, len(order)), pa.int32()), pa.array(order - edges[doc[order]], pa.int64())
                )
                own = pa.array(doc[order][cuts])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(own),
                        part.column(1).take(own),
                        pa.array(words[doc[order][cuts]], pa.int64()),
                        pa.array(seeds[order][cuts].view(np.int64)),
                        places,
                    ],
                    ["id", "text_key", "words", "seed", "places"],
                )

    return table.mapInArrow(run, "id long, text_key long, words long, seed long, places array<long>")


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """The fixed bit table of all seeds; the driver gets each taken slot once."""
    slots = seeds.select(F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")).distinct()
    taken = np.zeros(1 << FILTER_BITS, np.uint8)
    taken[slots.toArrow().column(0).to_numpy()] = 1
    return np.packbits(taken, bitorder="little")


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and test item that it holds.

    Columns: doc_id, text_key, item_id, item_words, covered_words and tiles
    (item word, document word, length). ``text_key`` is the xxhash64 of the
    text and tells rows apart that share an id. Case, white space and ASCII
    marks do not count. Null texts and items of under five words match
    nothing. ``docs`` has doc_id and text, ``benchmark`` item_id and text;
    other columns are ignored.
    """
    items = _seeds(benchmark.select("item_id", F.xxhash64("text"), "text"))
    found = _seeds(docs.select("doc_id", F.xxhash64("text"), "text"), _bit_table(items))
    items = items.select(
        F.col("id").alias("item_id"), F.col("text_key").alias("item_key"), F.col("words").alias("item_words"), "seed",
        F.col("places").alias("item_places"),
    ).distinct()
    shared = (
        found.select(F.col("id").alias("doc_id"), "text_key", "seed", "places")
        .join(items, "seed")
        .groupBy("doc_id", "text_key", "item_id", "item_key", "item_words")
        .agg(
            F.collect_set(F.struct("item_places", "places")).alias("seeds"),  # at most the item's own windows
            F.sum(F.size("item_places")).alias("windows"),
        )
        .where(F.col("windows") * WORDS >= F.col("item_words") * F.lit(coverage))  # a window covers five words
    )

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                most = 2 * row["item_words"]
                seeds = [(seed["item_places"], ends_of_runs(seed["places"], most)) for seed in row.pop("seeds")]
                pairs = [(i, d) for of_item, of_doc in seeds for i in of_item for d in of_doc]
                marked = tiles(*zip(*pairs))
                row["covered_words"] = sum(length for *_, length in marked)
                row["tiles"] = [{"item": i, "doc": d, "length": n} for i, d, n in marked]
                if row["covered_words"] >= coverage * row["item_words"]:
                    rows.append(row)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)

    return shared.drop("item_key", "windows").mapInArrow(
        tile,
        "doc_id long, text_key long, item_id long, item_words long, covered_words long, "
        "tiles array<struct<item: long, doc: long, length: long>>",
    )


_FOUND = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_key", "item_id", "item_words", "covered_words")]
    + [("tiles", pa.list_(pa.struct([(name, pa.int64()) for name in ("item", "doc", "length")])))]
)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no test item, with the columns they came with."""
    found = contaminated(docs, benchmark, coverage).select(F.col("doc_id").alias("_id"), "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["text_key"])
    return docs.join(found, same, "left_anti")
