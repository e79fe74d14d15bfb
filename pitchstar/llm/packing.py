"""Packing documents into training sequences by best fit, longest first.

A document longer than a window is first cut into full windows, which are
sequences of their own. What is left of each document goes, longest first,
into the open window with the least room that still holds it. A segment tree
over the possible amounts of room finds that window in a few steps.

Each task packs what it reads in blocks of a bounded number of ids, so nothing
is shuffled and memory does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pitchstar.llm.encoding import encoder

WINDOW = 2048
BLOCK_IDS = 1 << 24  # ids held by one task before it packs them

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by the room they have left."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.most = [0] * (2 * self.leaves)  # in each subtree, 1 if any window is open there
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, window_no: int, room: int) -> None:
        self.at[room].append(window_no)
        node = room + self.leaves
        while node and not self.most[node]:
            self.most[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``need``, and that room; it is open no longer."""
        node = need + self.leaves
        while not self.most[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.most[2 * node] else 2 * node + 1
        room = node - self.leaves
        window_no = self.at[room].pop()
        if not self.at[room]:
            self.most[node] = 0
            while node > 1 and not (self.most[node] or self.most[node ^ 1]):
                node >>= 1
                self.most[node] = 0
        return window_no, room


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int], int]:
    """Window number and offset of each piece, and the number of windows; pieces are 1 to ``window`` long."""
    windows, offsets, opened = [0] * len(lengths), [0] * len(lengths), 0
    rooms = OpenWindows(window)
    for k in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        found = rooms.take(lengths[k])
        if found is None:
            found = opened, window
            opened += 1
        windows[k], offsets[k] = found[0], window - found[1]
        if found[1] > lengths[k]:
            rooms.put(found[0], found[1] - lengths[k])
    return windows, offsets, opened


def pack(
    docs: DataFrame, vocabulary: str, end_id: int, window: int = WINDOW, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Pack every whole text, with the end id after it, into sequences of at most ``window`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens (ids of the whole document), sequence_id, offset in
    that sequence, and ids (little-endian unsigned 32-bit). A null or empty
    text is the end id alone. Rows that repeat an id are packed one by one.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = [column.split()[0] for column in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(vocabulary).encode
        sequence = TaskContext.get().partitionId() << 33
        rest: list[tuple] = []  # doc_id, start, length, ids of the whole document, ids
        held = 0

        def packed() -> pa.RecordBatch:
            windows, offsets, _ = best_fit([x[2] for x in rest], window)
            return batch([(*x[:4], sequence + w, at, x[4]) for x, w, at in zip(rest, windows, offsets)])

        for docs_in in batches:
            for at in range(0, docs_in.num_rows, 256):
                some, full = docs_in.slice(at, 256), []
                for doc_id, ids in zip(some.column(0).to_pylist(), encode_texts(some.column(1).to_pylist())):
                    ids += end
                    tokens = len(ids) // 4
                    whole = tokens // window * window
                    for start in range(0, whole, window):
                        full.append((doc_id, start, window, tokens, sequence, 0, ids[4 * start : 4 * (start + window)]))
                        sequence += 1
                    if whole < tokens:
                        rest.append((doc_id, whole, tokens - whole, tokens, ids[4 * whole :]))
                        held += tokens - whole
                if full:
                    yield batch(full)
                if held >= block_ids:
                    yield packed()
                    sequence += len(rest)  # at most one window per piece
                    rest, held = [], 0
        if rest:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
