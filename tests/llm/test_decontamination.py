"""Greedy tiling against a version that compares every word of the item with every word of the text."""

import random

from pitchstar.llm import decontamination


def covered(item, text, least=5):
    """Words of the item marked by taking the longest common run that is free on both sides, over and over."""
    free_item, free_text, total = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(text)):
                n = 0
                while i + n < len(item) and d + n < len(text) and item[i + n] == text[d + n] and free_item[i + n] and free_text[d + n]:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < least:
            return total
        free_item[i : i + n], free_text[d : d + n] = [False] * n, [False] * n
        total += n


def test_same_as_comparing_all_words(spark):
    draw = random.Random(3)
    items = [[draw.choice("abc") for _ in range(draw.randint(5, 14))] for _ in range(5)]
    items += [["a"] * 9, ["a"] * 5 + ["b"] + ["a"] * 5]
    texts = [[draw.choice("abc") for _ in range(draw.randint(5, 40))] for _ in range(30)]
    texts += [["c"] * 4 + ["a"] * 60 + ["b"] + ["a"] * 50, ["a"] * 70, ["b", "a"] * 30]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["covered_words"] for r in decontamination.contaminated(docs, tests).collect()}
    wanted = {(d, i): covered(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {key: n for key, n in wanted.items() if n >= 0.6 * len(items[key[1]])}


def test_a_word_repeated_very_often(spark):
    item = " ".join(["word"] * 40)
    docs = spark.createDataFrame([(1, "word " * 500_000 + "end"), (2, "word word")], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["covered_words"]) for r in found] == [(1, 40)]


def test_only_the_middle_of_long_runs_is_left_out():
    places = [1, 2, 5, *range(10, 40), 50]
    assert decontamination.ends_of_runs(places, 3) == [1, 2, 5, 10, 11, 12, 37, 38, 39, 50]
    assert decontamination.ends_of_runs(places, 17) == places
