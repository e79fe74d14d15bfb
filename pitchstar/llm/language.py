"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, counted over
a bounded sample of labelled documents. The cost of a byte is its exact code
length: that of its count after the longest context in which the language has
seen it, plus the escapes from the longer ones. Counts are frozen after
training, so a text's code length is a sum over its bytes. The language with
the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
SAMPLE_DOCS = 1000  # labelled documents per language that a model is trained on, about
PIECE = 1 << 19  # bytes scored at once
_LEAD = b"\n" * ORDER  # stands before every text, so that its first bytes have a context


def _join(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts with their leads as one run of bytes, and where each lead starts, from position ORDER on."""
    raw = [_LEAD + text.encode() for text in texts]
    starts = np.cumsum([0, *map(len, raw)])[:-1]
    return np.frombuffer(_LEAD + b"".join(raw), np.uint8), starts


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """The number spelt by the ``size`` bytes that end at each position from ORDER on."""
    out = np.zeros(len(data) - ORDER, np.int64)
    for back in range(size - 1, -1, -1):
        out = (out << 8) | data[ORDER - back : len(data) - back]
    return out


class Model:
    """Context trees of all languages, as tables of code lengths by gram (context and byte) and language."""

    def __init__(self, languages: list[str], grams: list[np.ndarray], counts: list[np.ndarray]):
        """``grams[k]``: sorted numbers of k + 1 bytes; ``counts[k]``: how often each language has them."""
        self.languages = languages
        self.grams, self.costs, self.contexts, self.escapes = grams, [], [], []
        for size, (own, seen) in enumerate(zip(grams, counts), 1):
            contexts, place = np.unique(own >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, place, seen)
            np.add.at(kinds, place, seen > 0)
            # A context escapes as often as it has kinds of next bytes; one that a language lacks costs nothing.
            self.contexts.append(contexts)
            self.escapes.append(np.log2((total + kinds + (kinds == 0)) / np.maximum(kinds, 1)).astype(np.float32))
            found = np.log2((total + kinds)[place] / np.maximum(seen, 1) + (seen == 0))
            shorter = self.escapes[-1][place] + self.cost(own & ((1 << 8 * (size - 1)) - 1), size - 1)
            self.costs.append(np.where(seen > 0, found, shorter).astype(np.float32))

    def cost(self, grams: np.ndarray, size: int) -> np.ndarray:
        """Bits of each gram's last byte after its others, by language."""
        if not size:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        place = np.minimum(np.searchsorted(self.grams[size - 1], grams), len(self.grams[size - 1]) - 1)
        out = self.costs[size - 1][place]
        new = np.flatnonzero(self.grams[size - 1][place] != grams)
        if len(new):
            contexts = grams[new] >> 8
            place = np.minimum(np.searchsorted(self.contexts[size - 1], contexts), len(self.contexts[size - 1]) - 1)
            met = self.contexts[size - 1][place] == contexts
            out[new] = self.escapes[size - 1][place] * met[:, None]
            out[new] += self.cost(grams[new] & ((1 << 8 * (size - 1)) - 1), size - 1)
        return out

    def bits(self, texts: list[str]) -> np.ndarray:
        """Code length of every whole text by language."""
        data, starts = _join(texts)
        total = np.zeros((len(texts), len(self.languages)))
        leads = (starts[:, None] + np.arange(ORDER)).ravel()
        for at in range(0, len(data) - ORDER, PIECE):
            costs = self.cost(_grams(data[at : at + PIECE + ORDER], ORDER + 1), ORDER + 1)
            costs[leads[(leads >= at) & (leads < at + len(costs))] - at] = 0
            first = np.searchsorted(starts, at, side="right") - 1
            cuts = np.maximum(starts[first : np.searchsorted(starts, at + len(costs))] - at, 0)
            total[first : first + len(cuts)] += np.add.reduceat(costs, cuts, axis=0, dtype=float)
        return total


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model | None:
    """A model of the languages in ``lang``, from about ``sample_docs`` documents of each.

    The sample is drawn by a hash of ``doc_id``, evenly over the table. Rows
    without text or language are left out; None if no row is left. The driver
    gets a count per language and the sample's distinct grams, both bounded.
    """
    labelled = docs.where("lang is not null and length(text) > 0").select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in set(batch.column(0).to_pylist()):
                own = [t for x, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if x == lang]
                data, starts = _join(own)
                keep = np.ones(len(data) - ORDER, bool)
                keep[(starts[:, None] + np.arange(ORDER)).ravel()] = False
                for size in range(1, ORDER + 2):
                    grams, n = np.unique(_grams(data, size)[keep], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array([size] * len(grams), pa.int32()), pa.array(grams), pa.array(n)],
                        ["lang", "size", "gram", "n"],
                    )

    sample = labelled.where(chance < F.element_at(share, F.col("lang"))).select("lang", "text")
    counted = (
        sample.mapInArrow(count, "lang string, size int, gram long, n long")
        .groupBy("lang", "size", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    lang, size, gram, n = (counted.column(k).to_numpy() for k in range(4))
    if not len(n):
        return None
    column = np.searchsorted(languages, lang.astype(str))
    grams, counts = [], []
    for k in range(1, ORDER + 2):
        own = size == k
        known, place = np.unique(gram[own], return_inverse=True)
        table = np.zeros((len(known), len(languages)))
        table[place, column[own]] = n[own]
        grams.append(known)
        counts.append(table)
    return Model(languages, grams, counts)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    ``score`` is the language's probability if all were equally likely before.
    A text that is null or has no letter, or a missing model, gives ``und``
    with score 0; equal costs give the first language by name. ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, letter = shared.value, regex.compile(r"\p{L}").search
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                texts = [text or "" for text in part.column(1).to_pylist()]
                languages, scores = ["und"] * len(texts), np.zeros(len(texts))
                able = [k for k, text in enumerate(texts) if model and letter(text)]
                if able:
                    bits = model.bits([texts[k] for k in able])
                    best = bits.argmin(axis=1)
                    scores[able] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                    for k, b in zip(able, best.tolist()):
                        languages[k] = model.languages[b]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(languages), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")
