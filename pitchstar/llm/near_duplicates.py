"""Join of documents whose sets of five-word n-grams have a Jaccard similarity of 0.8 or more.

1. Documents with the same set are copies; one stands for all of them.
2. MinHash signatures are cut into bands. The number of bands and of rows in
   each follows from the recall wanted at the threshold. Sets that share a
   band's hash are shuffled together and linked to the smallest of them, so a
   bucket gives as many candidate links as it has members, not their square.
3. All sets of a connected candidate group are compared on their full n-grams.
   Large groups are cut into blocks, and every pair of blocks is a task's work.
   A task returns counts and one link per set, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchstar.llm.shingles import mixed, word_ngrams
from pitchstar.operators.graph import connected_components
from pitchstar.session import new_work_folder, stored

SIMILARITY = 0.8
RECALL = 0.999  # of pairs right at the threshold; more similar pairs are found more surely
HASHES = 128  # at most, in a signature
BLOCK = 256  # sets per block of a large group


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """The most selective (most rows) banding within ``hashes`` that reaches ``recall`` at ``similarity``."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("too few hashes for this recall")


def _sets(texts: pa.Array) -> list[np.ndarray]:
    grams, edges = word_ngrams(texts)
    return [np.unique(grams[a:b]) for a, b in zip(edges, edges[1:])]


def _digest(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document with words: doc_id, digest of its n-gram set, and one hash per band."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                grams, edges = word_ngrams(part.column(1))
                able = np.flatnonzero(np.diff(edges))
                if not len(able):
                    continue
                lowest = np.stack(
                    [np.minimum.reduceat((grams * seed) >> np.uint64(20), edges[able]) for seed in seeds], axis=1
                ).reshape(len(able), bands, rows)
                keys = np.zeros((len(able), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    keys = mixed(keys * seeds[0] + lowest[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(able)),
                        pa.array([_digest(np.unique(grams[edges[k] : edges[k + 1]])) for k in able], pa.binary()),
                        pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "digest", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def _similar(sets: list[np.ndarray], similarity: float, columns: int = 8192) -> np.ndarray:
    """Which sets reach the similarity, as a square table; each set with itself does not."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    gram = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[gram]  # n-grams of one set only meet nothing
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(gram[-1]) + 1, columns):
        a, b = np.searchsorted(gram, [low, low + columns])
        table = np.zeros((len(sets), columns), np.float32)
        table[owner[a:b], gram[a:b] - low] = 1
        common += table @ table.T
    sizes = np.array([len(x) for x in sets])
    out = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(out, False)
    return out


def _compare(similarity: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links within one block (its number comes twice in the key) or between two."""
        rows = rows.drop_duplicates("node")
        links = _similar([np.asarray(x) for x in rows["grams"]], similarity)
        block = rows["block"].to_numpy()
        if key[1] != key[2]:
            links &= block[:, None] != block
        nodes = rows["node"].to_numpy()
        label, old = nodes.copy(), None
        while old is None or (label != old).any():
            old = label
            label = np.minimum(old, np.where(links, old, np.iinfo(np.int64).max).min(axis=1))
        return pd.DataFrame({"node": nodes, "label": label, "n_links": links.sum(axis=1)})

    return run


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_copies.

    ``class_id`` is the smallest doc_id connected to the document by links,
    ``n_links`` the number of different n-gram sets linked to its own, and
    ``n_copies`` the number of documents with its very set, itself included.
    A text without words, or a row without id, is in no group: its class_id is
    its own id. ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    """
    folder = new_work_folder(docs.sparkSession, "near-duplicates")
    signed = stored(signatures(docs.where("doc_id is not null"), *bands_and_rows(similarity, recall)), f"{folder}/signatures")
    sets = signed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_copies"), F.first("bands").alias("bands")
    )
    # Sets get numbers of their own, because one doc_id may stand for several texts. Stored, they stay the same.
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), f"{folder}/sets")

    banded = sets.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    near = banded.join(stored(buckets, f"{folder}/buckets"), "band").where("node != first").select("node", "first").distinct()
    groups = _components(near, "first").withColumnRenamed("component", "candidates")
    sizes = groups.groupBy("candidates").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = groups.join(stored(sizes, f"{folder}/sizes"), "candidates").join(sets.select("node", "doc_id", "digest"), "node")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                own = _sets(part.column(4))
                # Of the texts of an id, only the one with this set counts.
                keep = [k for k, digest in enumerate(part.column(3).to_pylist()) if _digest(own[k]) == digest]
                values = pa.array([own[k].view(np.int64) for k in keep], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k).take(pa.array(keep, pa.int64())) for k in range(3)), values],
                    ["node", "candidates", "blocks", "grams"],
                )

    full = members.join(docs.select("doc_id", "text"), "doc_id").select("node", "candidates", "blocks", "digest", "text")
    full = full.mapInArrow(grams, "node long, candidates long, blocks long, grams array<long>")
    full = full.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    full = full.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tasks = ["candidates", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    compared = full.select(*tasks, "node", "block", "grams").groupBy("candidates", "low", "high")
    links = stored(compared.applyInPandas(_compare(similarity), "node long, label long, n_links long"), f"{folder}/links")

    classes = _components(links.where("node != label").select("node", "label").distinct(), "label")
    firsts = classes.join(sets.select("node", "doc_id"), "node").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(stored(firsts, f"{folder}/classes"), "component").select("node", "class_id")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    found = sets.select("digest", "node", "doc_id", "n_copies").join(classes, "node", "left").join(counts, "node", "left")
    found = found.select("digest", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links", "n_copies")
    with_words = signed.select("doc_id", "digest").join(found, "digest").drop("digest")
    no_words = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)) | F.col("doc_id").isNull())
    alone = no_words.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).alias("n_links"), F.lit(1).alias("n_copies"))
    return with_words.unionByName(alone).select(
        "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.col("n_copies").cast("long")
    )


def _components(links: DataFrame, to: str) -> DataFrame:
    """(node, component) of an undirected link table."""
    both = links.select(F.col("node").alias("src"), F.col(to).alias("dst"))
    both = both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return connected_components(both.select(F.col("src").alias("node")).distinct(), both)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.

    Rows that share an id are one document, which stays or goes as a whole: it
    goes if each of its texts has such a copy, so that no text is lost.
    """
    copies = near_duplicates(docs).groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("class_id")).alias("copy"))
    copies = copies.where("copy").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
