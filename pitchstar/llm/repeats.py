"""Removing every byte that lies in a long string found elsewhere in the corpus.

Strings of 400 bytes that start at every byte are grouped in three passes.
Those that share a key go on to the next pass together, and one that is left
alone drops out. After the last pass equal groups are exactly the repeated
strings. Suffixes are not put in order: a sort by their leading bytes would
shuffle a row per byte of text.

Neighbouring suffixes are handled as one piece as long as they can be:

- The first key of a suffix is the 64-byte gram with the lowest hash in its
  400 bytes, and the distance to it. Over a hundred neighbours share that gram
  on average, so a pass starts with one row for all of them.
- A piece whose whole text occurs twice is repeated as a whole. Its copies are
  settled and one of them goes on, as a partner for others.
- A piece goes on only if the text common to all its suffixes also occurs in a
  piece that differs. It is then cut into smaller pieces, the last of which are
  single suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchstar.session import new_work_folder

LENGTH = 400
GRAM = 64
PASSES = (LENGTH - GRAM + 1, 24, 1)  # most suffixes in a piece, by pass
SEGMENT = 1 << 20  # suffixes looked at together; the low bits of a hash hold their place

_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
PIECES = "doc long, text_key long, anchor long, low long, high long, core long, whole_a long, whole_b long"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 64 bytes from each position on, by doubling from 8."""
    out = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * _FACTORS[0]
    out ^= out >> np.uint64(29)
    size = 8
    for factor in _FACTORS[1:]:
        later = out[size:]
        out = out[:-size] * factor + (later ^ (later >> np.uint64(31)))
        out ^= out >> np.uint64(32)
        size *= 2
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def first_pieces(data: np.ndarray) -> np.ndarray:
    """Rows of (anchor, low, high, core) for all suffixes of a text: those from low to high share the anchor's gram."""
    out = [np.zeros((0, 4), np.int64)]
    for base in range(0, len(data) - LENGTH + 1, SEGMENT - LENGTH):
        part = np.ascontiguousarray(data[base : base + SEGMENT - 1])
        hashes = _gram_hashes(part)
        place = np.uint64(SEGMENT - 1)
        lowest = _lowest((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), PASSES[0])
        anchor = (lowest[: SEGMENT - LENGTH] & place).astype(np.int64)
        cuts = np.flatnonzero(np.diff(anchor)) + 1
        low, high = np.append(0, cuts), np.append(cuts, len(anchor)) - 1
        out.append(np.stack([anchor[low] + base, low + base, high + base, hashes[anchor[low]].view(np.int64)], 1))
    return np.concatenate(out)


def smaller_pieces(data: bytes, pieces: list[tuple[int, int, int]], size: int) -> np.ndarray:
    """Cut pieces (anchor, low, high) at multiples of ``size`` before their anchor; rows as ``first_pieces``."""
    out = []
    for anchor, low, high in pieces:
        for block in range((anchor - high) // size, (anchor - low) // size + 1):
            nearest = anchor - block * size  # the last suffix that the block can hold
            common = data[nearest : nearest - size + 1 + LENGTH]
            core = xxhash.xxh3_64_intdigest(common, block) - (1 << 63)
            out.append((anchor, max(low, nearest - size + 1), min(high, nearest), core))
    return np.array(out, np.int64).reshape(-1, 4)


def _with_texts(rows: np.ndarray, data: bytes) -> np.ndarray:
    """Add two columns with a hash of each piece's whole text."""
    digests = [xxhash.xxh3_128_digest(data[a : b + LENGTH]) for a, b in zip(rows[:, 1].tolist(), rows[:, 2].tolist())]
    return np.concatenate([rows, np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)], axis=1)


def _batch(keys: list[tuple], rows: list[np.ndarray]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    sizes = [len(x) for x in rows]
    values = np.concatenate(rows)
    own = [pa.array([key[k] for key in keys], pa.int64()).take(pa.array(np.repeat(np.arange(len(keys)), sizes))) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([*own, *(pa.array(np.ascontiguousarray(values[:, k])) for k in range(6))], names)


def _all_pieces(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                keys, rows = [], []
                for doc, text_key, text in zip(*(column.to_pylist() for column in part.columns)):
                    data = (text or "").encode()
                    if len(data) >= LENGTH:
                        keys.append((doc, text_key))
                        rows.append(_with_texts(first_pieces(np.frombuffer(data, np.uint8)), data))
                if rows:
                    yield _batch(keys, rows)

    return texts.mapInArrow(run, PIECES)


def _cut_pieces(texts: DataFrame, pieces: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                doc, text_key, text, own = (column[0].as_py() for column in batch.slice(at, 1).columns)
                data = text.encode()
                rows = smaller_pieces(data, [(x["anchor"], x["low"], x["high"]) for x in own], size)
                yield _batch([(doc, text_key)], [_with_texts(rows, data)])

    by_doc = pieces.groupBy("doc", "text_key").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("pieces"))
    return texts.join(by_doc, ["doc", "text_key"]).mapInArrow(run, PIECES)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc, text_key, start, end): byte ranges of ``docs`` made of strings that also start elsewhere.

    ``doc`` is doc_id (-1 if null) and ``text_key`` the xxhash64 of the text.
    Ranges may overlap; together they hold exactly the repeated strings.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "repeats")
    texts = _texts(docs)
    found, pieces = [], None

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    for turn, size in enumerate(PASSES):
        rows = _all_pieces(texts) if pieces is None else _cut_pieces(texts, pieces, size)
        cores = rows.groupBy("core").agg(
            F.count(F.lit(1)).alias("n"), (F.min("whole_a") != F.max("whole_a")).alias("differ")
        )
        # Counts are stored before they are joined: Spark can then split a common key's rows over many tasks.
        cores = stored(cores.where("n > 1").select("core", "differ"), f"cores-{turn}")
        shared = stored(rows.join(cores, "core"), f"shared-{turn}")
        wholes = shared.groupBy("whole_a", "whole_b").agg(
            F.count(F.lit(1)).alias("n"), *[F.first(x).alias(x) for x in ("doc", "text_key", "anchor", "low", "high", "differ")]
        )
        wholes = stored(wholes, f"wholes-{turn}")
        twice = wholes.where("n > 1").select("whole_a", "whole_b")
        found.append(
            stored(shared.join(twice, ["whole_a", "whole_b"]).select("doc", "text_key", "low", "high"), f"found-{turn}")
        )
        if size > 1:
            pieces = wholes.where("differ").select("doc", "text_key", "anchor", "low", "high")
    out = found[0].unionByName(found[1]).unionByName(found[2])
    return out.select("doc", "text_key", F.col("low").alias("start"), (F.col("high") + LENGTH).alias("end"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc"), F.xxhash64("text").alias("text_key"), "text")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (array of start and end), kept (the other bytes).

    A byte goes if any 400-byte string over it also starts anywhere else, in
    the same document too. Texts are UTF-8 and are judged as they came in; a
    null text is empty. ``removed`` holds the longest unbroken ranges. Rows
    that repeat a whole document repeat its strings. ``docs`` has doc_id and
    text; other columns are ignored.
    """
    ranges = repeated_strings(docs).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                rows = []
                for doc_id, text, own in zip(*(column.to_pylist() for column in part.columns)):
                    data, removed = (text or "").encode(), []
                    for start, end in sorted((x["start"], x["end"]) for x in own or []):
                        if removed and start <= removed[-1]["end"]:
                            removed[-1]["end"] = max(end, removed[-1]["end"])
                        else:
                            removed.append({"start": start, "end": end})
                    edges = [0, *(at for x in removed for at in (x["start"], x["end"])), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append({"doc_id": doc_id, "n_bytes": len(data), "removed": removed, "kept": kept})
                yield pa.RecordBatch.from_pylist(rows, schema=_KEPT)

    own = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    joined = own.join(ranges, ["doc", "text_key"], "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


_KEPT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)
