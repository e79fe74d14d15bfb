"""Prefix trie of conversations: which turns several conversations begin with, and what sharing them saves.

1. Every conversation becomes a path: one 16-byte key per turn, which stands
   for the turn and all before it. Conversations are sorted by path over the
   whole cluster and numbered, so those that share a prefix stand together.
2. The sorted conversations are cut into blocks of equal size. A task takes a
   block and the conversation before it, lists how many turns each one shares
   with its predecessor (its LCP), and builds a sparse table of range minima.
3. Every prefix that may end a branch, namely what a conversation shares with
   its neighbour, and the conversation itself, searches the table to its left
   and to its right for its members, independently of all others. Counts over
   a node's whole subtree are differences of running sums over its members.
4. Nodes that reach over the edge of a block are added up by their key.

A block holds a fixed number of conversations, whatever they share, so a prefix
common to a third of all of them costs a row per block and no more. A single
conversation is never split: a task holds about 30 bytes for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchstar.operators.keys import dense_index
from pitchstar.session import new_work_folder

BLOCK = 8192  # conversations that a task looks at together
KEY = 16  # bytes of a turn's key

NODES = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the keys of every conversation's turns and the bytes of their texts.

    Turns go by number, null first, those of equal number by their key. A null
    role or text counts as empty, and turns without conv_id are left out.
    ``conversations`` may name further ids, which have no turns.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", key.alias("key"), F.octet_length(text).alias("size")).alias("turn"),
    )
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(more.distinct(), allowMissingColumns=True)

    def chained(path: Column, turn: Column) -> Column:
        return F.concat(path, F.unhex(F.md5(F.concat(F.substring(path, -KEY, KEY), turn["key"]))))

    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return found.select(
        "conv_id",
        F.aggregate("turns", F.lit(b""), chained).alias("path"),
        F.transform("turns", lambda x: x["size"].cast("long")).alias("sizes"),
    )


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths share. A key covers all turns before it, so the last equal one can be searched for."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        at = slice(KEY * (middle - 1), KEY * middle)
        low, high = (middle, high) if a[at] == b[at] else (low, middle - 1)
    return low


class RangeMinimum:
    """Sparse table over ``values``: minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(last := self.levels[-1]) > (step := 1 << (len(self.levels) - 1)):
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of every range from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.levels[k][first[of]], self.levels[k][last[of] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row are ``floor`` or more: from ``start`` on (step 1) or up to it (step -1)."""
        n, size = np.zeros(len(start), np.int64), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            width = 1 << k
            first = start + n if step > 0 else start - n - width + 1
            inside = (first >= 0) & (first + width <= size)
            n[inside] += width * (self.levels[k][first[inside]] >= floor[inside])
        return n


def _running(values: np.ndarray) -> np.ndarray:
    """Sum of the values before each place, and of all."""
    return np.concatenate([[0], np.cumsum(values)])


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item ``counts`` times: its index, and the number of the repetition."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def block_nodes(ids: np.ndarray, path: list[bytes], sizes: list[np.ndarray], before: bytes | None) -> pd.DataFrame:
    """All nodes with a member among these sorted conversations, counted over them; ``before`` is their predecessor."""
    n = len(ids)
    length = np.array([len(p) // KEY for p in path])
    previous = [before, *path[:-1]]
    # What each shares with the one before it; -1 for the very first, which shares not even the root.
    lcp = np.array([-1 if a is None else _shared(a, b) for a, b in zip(previous, path)])
    running = [_running(s) for s in sizes]
    common = np.array([r[max(k, 0)] for r, k in zip(running, lcp)])

    # Candidates: what a conversation shares with the next one, and the conversation itself.
    table = RangeMinimum(lcp[1:])
    at, depth = np.concatenate([np.arange(n - 1), np.arange(n)]), np.concatenate([lcp[1:], length])
    first = at - table.reach(at - 1, depth, -1)
    last = at + table.reach(at, depth, 1)
    _, once = np.unique(np.stack([first, depth]), axis=1, return_index=True)
    first, last, depth = first[once], last[once], depth[once]

    # Shorter prefixes with the same members, down to the next branch, are nodes too.
    inner = np.append(lcp, -1)
    inner[0] = -1
    above = np.maximum(inner[first], inner[last + 1])
    which, step = _spread(depth - above)
    first, last, depth = first[which], last[which], above[which] + 1 + step

    # Whether members stand before this block as well; if so, the first one here is compared with them.
    goes_on = lcp[first] >= depth
    from_here = first + 1 - goes_on
    until = np.array([running[i][max(d - 1, 0)] for i, d in zip(first, depth)])
    bytes_shared = _running(common)
    saved = bytes_shared[last + 1] - bytes_shared[from_here] - (last + 1 - from_here) * until

    # A conversation that adds turns, or the first without any, ends in a new leaf; if it goes on from the
    # end of the one before, that was none.
    adds = lcp < length
    ends = np.append(-1 if before is None else len(before) // KEY, length[:-1])
    ended, continued = _running(adds), _running(adds & (lcp == ends) & (lcp >= 0))
    leaves = ended[last + 1] - ended[first] - (continued[last + 1] - continued[from_here])

    # A child begins where a member adds turns right after this prefix.
    span = n + 1
    branches = np.sort((lcp * span + np.arange(n))[adds])
    children = np.searchsorted(branches, depth * span + last + 1) - np.searchsorted(branches, depth * span + first + 1)
    children += (lcp[first] <= depth) & (length[first] > depth)

    key = [path[i][KEY * (d - 1) : KEY * d] if d else b"" for i, d in zip(first, depth)]
    parent = [None if d == 0 else path[i][KEY * (d - 2) : KEY * (d - 1)] if d > 1 else b"" for i, d in zip(first, depth)]
    return pd.DataFrame(
        {
            "node": key,
            "parent": parent,
            "depth": depth,
            "conv_id": RangeMinimum(ids).least(first, last),
            "n_convs": last - first + 1,
            "n_children": children,
            "n_leaves": leaves,
            "saved_bytes": saved,
        }
    )


def _of_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place", ignore_index=True)
    before = rows["path"][0] if rows["ahead"][0] else None
    own = rows[~rows["ahead"]]
    if own.empty:
        return pd.DataFrame(columns=[x.split()[0] for x in NODES.split(", ")])
    return block_nodes(own["conv_id"].to_numpy(), list(own["path"]), list(own["sizes"]), before)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node from the listed ids of its blocks, which come in order; holds one list at a time."""
    node, digest = None, None

    def row():
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at == node:
                digest.update(b",")
            else:
                if digest is not None:
                    yield row()
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
    if digest is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (the root) to whole conversations.

    ``turns`` has conv_id, turn, role and text; see :func:`paths` for nulls and
    ties. Members of a node are the conversations that begin with it.

    - conv_id: its smallest member; parent_conv_id: that of the node one turn shorter (root: null);
    - depth: its turns; n_convs: its members; n_children: the nodes one turn longer;
    - n_leaves: the nodes without children in its subtree, itself included;
    - saved_bytes: bytes of text that its subtree stores once instead of once per member;
    - ends_sha256: hash of the ids of members that end here, ascending and joined by commas.

    No conversations give no rows.
    """
    spark = turns.sparkSession
    folder = new_work_folder(spark, "trie")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    placed = stored(dense_index(paths(turns, conversations), "place", order=["path", "conv_id"]), "placed")
    number = F.floor(F.col("place") / block)
    # The last conversation of a block also goes ahead of the next one.
    to = F.when((F.col("place") + 1) % block == 0, F.array(number, number + 1)).otherwise(F.array(number))
    blocks = placed.select("*", F.explode(to).alias("block")).withColumn("ahead", F.col("block") != number)
    parts = blocks.groupBy("block").applyInPandas(_of_block, NODES)
    totals = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    nodes = stored(parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *totals), "nodes")

    end = placed.select(F.substring("path", -KEY, KEY).alias("node"), number.alias("block"), "conv_id")
    lists = end.groupBy("node", "block").agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ends = lists.repartition("node").sortWithinPartitions("node", "block").mapInArrow(_end_digests, "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(parents, "parent", "left").join(ends, "node", "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
