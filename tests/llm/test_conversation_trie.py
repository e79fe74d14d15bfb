"""Prefix trie of made-up chat turns against a plain count of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from pitchstar.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    out = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        out.append(
            (
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                children[node],
                sum(children[x] == 0 for x in below),
                sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_same_as_counting_all_prefixes(spark, block):
    draw = random.Random(block)
    conversations = {c: [] for c in (3, 50)}
    for conv_id in range(-5, 45):
        length = draw.randint(1, 6)
        conversations[conv_id] = [("user" if k % 2 == 0 else "bot", draw.choice(["hi", "hé", "no"])) for k in range(length)]
    conversations |= {c: conversations[1] for c in range(100, 110)}  # copies
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, block).collect()
    assert sorted(map(tuple, found), key=str) == expected(conversations)


def test_nulls_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, None, "", "a"), (2, 5, "user", ""), (2, 5, "user", ""), (None, 1, "x", "y")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {(r["depth"], r["n_convs"], r["conv_id"]) for r in prefix_trie(turns).collect()}
    assert found == {(0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 2)}
    assert prefix_trie(turns.where("false")).collect() == []


def test_long_texts_and_conversations(spark):
    rows = [(c, k, "user", "x" * 200_000 if k == 0 else str(k)) for c in (1, 2) for k in range(400 + c)]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(nodes) == 403
    saved = 200_000 + sum(len(str(k)) for k in range(1, 401))
    assert {r["saved_bytes"] for r in nodes if r["depth"] == 0} == {saved}
