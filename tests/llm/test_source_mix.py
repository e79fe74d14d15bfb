"""Shares, order and repetition of mixed sources."""

from collections import Counter, defaultdict

import pytest

from pitchstar.llm import source_mix


def test_targets_and_limits(spark):
    # By weight, b would get 2/13 of the 1,000 words. It stops at three times its own; the others share the rest as 5 to 1 to 5.
    sizes = {"a": [300, 40, 0], "b": [7, 3], "c": [500], None: [90, 60]}
    rows = [(k, " ".join(["w"] * n), source) for source, all_sizes in sizes.items() for k, n in enumerate(all_sizes)]
    docs = spark.createDataFrame([*rows, (9, None, "a")], "doc_id long, text string, source string")
    mixed = source_mix.mix(docs, slot_words=8)
    targets = {r["source"]: r["target"] for r in mixed.sources.collect()}
    assert targets == pytest.approx({"a": 970 * 5 / 11, "b": 30, "c": 970 / 11, None: 970 * 5 / 11})

    words, pieces = Counter(), defaultdict(list)
    for r in mixed.pieces.collect():
        words[r["source"]] += r["n_words"]
        pieces[r["slot"]].append(r["n_words"])
        assert r["n_words"] > 0 and r["from_word"] + r["n_words"] <= r["size"]
    assert words == {s: round(t) for s, t in targets.items()}
    assert max(map(sum, pieces.values())) == 8
    taken = source_mix.words_taken(mixed).collect()
    assert len(taken) == docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in taken)


def test_every_pass_takes_whole_documents(spark):
    rows = [(k, " ".join(["w"] * (k % 50)), "small" if k < 40 else "big") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for r in source_mix.words_taken(source_mix.mix(docs, weights=(1, 1), slot_words=16)).collect():
        passes = r["target"] / r["source_size"]
        assert int(passes) * r["size"] <= r["taken"] <= (int(passes) + 1) * r["size"]


def test_sources_are_spread_evenly(spark):
    rows = [(k, " ".join(["w"] * 64), "abc"[k % 3]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = source_mix.mix(docs, slot_words=64).pieces.select("slot", "source").distinct().orderBy("slot").collect()
    for begin in range(0, len(pieces) - 64, 32):
        share = sum(r["source"] == "a" for r in pieces[begin : begin + 64]) / 64
        assert abs(share - 5 / 8) < 0.1


def test_rank_of_a_slot_counts_earlier_slots_of_its_source(spark):
    bits = 6
    slots = spark.range(64).selectExpr("id as slot").crossJoin(spark.createDataFrame([(0,), (1,), (22,), (63,)], "bound long"))
    found = slots.withColumn("classes", source_mix._below(slots["bound"], bits))
    found = found.select("slot", "bound", source_mix._earlier(found["slot"], "classes").alias("n")).collect()
    points = [int(format(k, "06b")[::-1], 2) for k in range(64)]
    assert all(r["n"] == sum(p < r["bound"] for p in points[: r["slot"]]) for r in found)


def test_odd_and_empty_documents(odd, empty):
    first, again = (source_mix.words_taken(source_mix.mix(odd)).collect() for _ in range(2))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert len(first) == odd.count()
    assert abs(sum(r["taken"] for r in first) - sum(r["size"] for r in first)) < 30
    assert source_mix.words_taken(source_mix.mix(empty)).collect() == []


def test_document_longer_than_many_slots(spark):
    docs = spark.createDataFrame([(1, "word " * 300_000, "a"), (2, "word", "b")], "doc_id long, text string, source string")
    taken = {r["doc_id"]: r["taken"] for r in source_mix.words_taken(source_mix.mix(docs)).collect()}
    assert taken == {1: 299_998, 2: 3}
