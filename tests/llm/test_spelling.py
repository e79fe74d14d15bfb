"""Spelling groups against a comparison of all words with all others."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pitchstar.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_same_as_comparing_all_words(spark):
    draw = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(draw.choice("abcdeü") for _ in range(draw.randint(7, 12)))
        words += [word] * draw.choice([2, 5, 30, 400])
        for _ in range(6):
            at = draw.randrange(len(word))
            slip = word[:at] + draw.choice(["", "a", "x" + word[at], "ü"]) + word[at + 1 :]
            words += [slip] * draw.randint(1, 40)
            words += [slip[1:]] * draw.randint(1, 4)
    rows = spark.createDataFrame([(w,) for w in [*words, None, "", "short"]], "word string")
    found = spelling.spelling_groups(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(found) == len({r["word"] for r in found})
    assert {tuple(r) for r in found} == expected(words)


def test_neighbourhood_is_complete_and_free_of_repeats():
    def key(symbols):
        return int(spelling._sums(np.array([symbols], np.uint64))[1][0, -1])

    for word in ([1, 1, 2, 3, 3, 3, 1], [2], [1, 1, 1]):
        near = {tuple(word)}
        for k in range(len(word) + 1):
            near |= {(*word[:k], s, *word[k:]) for s in (1, 2, 3)}
            near |= {(*word[:k], *more, *word[k + 1 :]) for more in ((), (1,), (2,), (3,))}
        found = [int(x) for _, keys in spelling.neighbourhood(np.array([word], np.uint64), 3) for x in keys]
        assert sorted(found) == sorted(map(key, near))


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "ÄRGER Straßenbahn straßenBAHN123Haltestelle x"), (2, None), (3, "")], "doc_id long, text string"
    )
    found = [(r["doc_id"], r["word"]) for r in spelling.words_of(docs).collect()]
    assert found == [(1, "straßenbahn"), (1, "straßenbahn"), (1, "haltestelle")]


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 20_000
    rows = spark.createDataFrame([(long,), (long,), (long[1:],), (long[1:],)], "word string")
    assert {(len(r["word"]), r["n_near"]) for r in spelling.spelling_groups(rows).collect()} == {(40_000, 1), (39_999, 1)}
    assert spelling.spelling_groups(rows.where(F.lit(False))).collect() == []
