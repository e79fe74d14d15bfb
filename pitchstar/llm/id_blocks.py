"""Token ids on disk as compressed bit or byte planes.

Documents are range-partitioned and sorted by id, so the files hold one
continuous stream of ids in that order. Each partition writes chunks of whole
documents. A chunk's stream is cut into blocks of a fixed number of ids; a
block is transposed so that equal bytes (or bits) of neighbouring ids lie side
by side, and each such plane is compressed with zstandard. The chunk's index
(its documents and their lengths, ids per block, compressed size of every
plane) lies in the same row, so any chunk can be read alone.

Chunks are stored as rows of a Parquet folder. Spark's committer then makes
rewrites after lost tasks safe, and the folder may lie in any store that Spark
reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchstar.llm.encoding import encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20  # a chunk is closed at the first document end past so many ids

CHUNKS = pa.schema(
    [
        ("part", pa.int32()),
        ("first_id", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("block_ids", pa.int32()),
        ("by_bits", pa.bool_()),
        ("plane_bytes", pa.list_(pa.int32())),
        ("planes", pa.large_binary()),
    ]
)
CHUNKS_DDL = (
    "part int, first_id long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
    "block_ids int, by_bits boolean, plane_bytes array<int>, planes binary"
)


def to_planes(block: np.ndarray, by_bits: bool = False) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids."""
    rows = block.astype("<u4").view(np.uint8).reshape(-1, 4)
    if by_bits:
        rows = np.packbits(np.unpackbits(rows, axis=1).T, axis=1)
        return [plane.tobytes() for plane in rows]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n_ids: int, by_bits: bool = False) -> np.ndarray:
    """Inverse of ``to_planes``."""
    rows = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    if by_bits:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids).T, axis=1)
    else:
        rows = rows.T
    return np.ascontiguousarray(rows).view("<u4").reshape(-1)


def _chunk(part: int, first_id: int, docs: list, ids: list[bytes], block_ids: int, by_bits: bool) -> pa.RecordBatch:
    press = zstandard.ZstdCompressor(level=3).compress
    stream = np.frombuffer(b"".join(ids), "<u4")
    planes = [
        press(plane)
        for at in range(0, len(stream), block_ids)
        for plane in to_planes(stream[at : at + block_ids], by_bits)
    ]
    row = {
        "part": part,
        "first_id": first_id,
        "n_ids": len(stream),
        "doc_ids": docs,
        "doc_tokens": [len(x) // 4 for x in ids],
        "block_ids": block_ids,
        "by_bits": by_bits,
        "plane_bytes": [len(plane) for plane in planes],
        "planes": b"".join(planes),
    }
    return pa.RecordBatch.from_pylist([row], schema=CHUNKS)


def write_ids(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
    chunk_ids: int = CHUNK_IDS,
    by_bits: bool = False,
) -> None:
    """Encode every whole text and write the ids, in ascending ``doc_id`` order, to a new folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text gives the end id alone. Null ids come first, and rows with the
    same id are ordered by text. An empty table writes an empty folder.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(vocabulary).encode
        part, written, waiting = TaskContext.get().partitionId(), 0, 0
        held: list[int | None] = []
        ids: list[bytes] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, own in zip(some.column(0).to_pylist(), encode_texts(some.column(1).to_pylist())):
                    held.append(doc_id)
                    ids.append(own + end)
                    waiting += len(own) // 4 + 1
                    if waiting >= chunk_ids:
                        yield _chunk(part, written, held, ids, block_ids, by_bits)
                        written, waiting, held, ids = written + waiting, 0, [], []
        if held:
            yield _chunk(part, written, held, ids, block_ids, by_bits)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, CHUNKS_DDL).write.option("compression", "none").parquet(folder)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it, and ``ids`` holds
    little-endian unsigned 32-bit ids with the end id.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield _documents(batch.slice(at, 1).to_pylist()[0])

    chunks = spark.read.schema(CHUNKS_DDL).parquet(folder)
    # One row per written partition, however many documents there are: safe to number in one task and to broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        chunks.groupBy("part")
        .agg(F.sum("n_ids").alias("_n"))
        .select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    rows = chunks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids"
    )


def _documents(chunk: dict) -> pa.RecordBatch:
    """The documents of one chunk, rebuilt from its planes by its index."""
    unpress = zstandard.ZstdDecompressor().decompress
    per_block = 32 if chunk["by_bits"] else 4
    ends = np.cumsum([0, *chunk["plane_bytes"]]).tolist()
    planes = [unpress(chunk["planes"][a:b]) for a, b in zip(ends, ends[1:])]
    blocks = []
    for k in range(0, len(planes), per_block):
        left = chunk["n_ids"] - k // per_block * chunk["block_ids"]
        blocks.append(from_planes(planes[k : k + per_block], min(left, chunk["block_ids"]), chunk["by_bits"]))
    stream = np.concatenate(blocks).tobytes()
    tokens = np.array(chunk["doc_tokens"], np.int64)
    starts = np.cumsum(tokens) - tokens
    return pa.RecordBatch.from_arrays(
        [
            pa.array([chunk["part"]] * len(tokens), pa.int32()),
            pa.array(chunk["doc_ids"], pa.int64()),
            pa.array(starts + chunk["first_id"]),
            pa.array(tokens),
            pa.array([stream[4 * a : 4 * (a + n)] for a, n in zip(starts.tolist(), tokens.tolist())], pa.binary()),
        ],
        ["part", "doc_id", "start", "n_tokens", "ids"],
    )
