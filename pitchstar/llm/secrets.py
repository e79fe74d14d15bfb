"""Secret scans over a trigram inverted index.

Each rule is a regular expression. From its syntax tree follow the texts that
any match must hold, and from those a Boolean query: one set of trigrams for
every alternative. Every batch of documents is an index segment: its needed
trigrams map to postings (document numbers), which a rule's query intersects
and unites. Only those candidates are searched with the expression itself. A
rule without a mandatory trigram searches every document.

Segments are built and asked where the documents are read, so nothing is
shuffled and an index never outgrows a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Rule(NamedTuple):
    """A kind of secret: a match counts if the given group is long enough."""

    kind: str
    pattern: str
    flags: int = 0
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_claims", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_in_url", r"://[^\s/:@]+:[^\s/:@]+@"),
)

_GAP = "\0"  # stands for any text, also none
_ALTERNATIVES = 64  # of one expression; past it a part counts as any text


def _texts(items) -> list[str]:
    """The alternatives that a parsed expression spells, with gaps where it is open."""
    out = [""]
    for op, arg in items:
        if op is syntax.LITERAL:
            part = [chr(arg)]
        elif op is syntax.SUBPATTERN:
            part = _texts(arg[-1])
        elif op is syntax.BRANCH:
            part = [text for branch in arg[1] for text in _texts(branch)]
        elif op is syntax.IN and all(kind is syntax.LITERAL for kind, _ in arg):
            part = [chr(code) for _, code in arg]
        elif op in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
            least, most, inner = arg
            part = [_GAP] if not least else [text * min(least, 3) + _GAP * (most > least) for text in _texts(inner)]
            if (least, most) == (0, 1):
                part = ["", *_texts(inner)]
        elif op is syntax.AT:
            part = [""]
        else:
            part = [_GAP]
        if len(out) * len(part) > _ALTERNATIVES:
            part = [_GAP]
        out = [text + more for text in out for more in part]
    return out


def trigram_query(rule: Rule) -> list[frozenset[int]] | None:
    """Alternatives of trigrams (ASCII lower case, as 24-bit numbers); None if a match may lack them."""
    out = set()
    for text in _texts(parser.parse(rule.pattern, rule.flags)):
        runs = [run.encode().lower() for run in text.split(_GAP)]
        out.add(frozenset(int.from_bytes(run[i : i + 3]) for run in runs for i in range(len(run) - 2)))
    return None if frozenset() in out else sorted(out, key=sorted)


class Segment:
    """Postings of the wanted trigrams over one batch of texts."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray, numbers: np.ndarray):
        """``wanted``: sorted trigrams; ``numbers``: by trigram, its place there plus one, else 0."""
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        upper = (data >= 0x41) & (data <= 0x5A)
        folded = (data + (upper * np.uint8(0x20))).astype(np.int32)
        found = numbers[(folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]] if len(data) > 2 else np.zeros(0, int)
        at = np.flatnonzero(found)
        doc = np.searchsorted(ends, at, side="right") - 1
        inside = at + 3 <= ends[doc + 1]
        pairs = np.unique(found[at[inside]].astype(np.int64) << 32 | doc[inside])
        trigrams = pairs >> 32
        cuts = np.searchsorted(trigrams, np.arange(1, len(wanted) + 2))
        self.postings = {
            int(t): pairs[a:b] & 0xFFFFFFFF for t, a, b in zip(wanted, cuts[:-1], cuts[1:])
        }

    def candidates(self, query: list[frozenset[int]]) -> np.ndarray:
        """Documents that hold all trigrams of any alternative."""
        return reduce(
            np.union1d, [reduce(np.intersect1d, [self.postings[t] for t in all_of]) for all_of in query]
        ).astype(int)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id, and spans as an array of (kind, start, end).

    Matches are leftmost and do not overlap within a kind. Offsets count code
    points, ``end`` is exclusive, and spans are ordered by start, then by the
    order of ``rules``. A null or empty text has none. ``docs`` has ``doc_id``
    and ``text``; other columns are ignored and repeated rows stay.
    """
    queries = {rule.kind: trigram_query(rule) for rule in rules}
    wanted = np.array(sorted({t for query in queries.values() for one in query or [] for t in one}), np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.zeros(1 << 24, np.uint16)
        numbers[wanted] = np.arange(1, len(wanted) + 1)
        compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                segment = Segment(part.column(1).cast(pa.string()), wanted, numbers)
                texts = part.column(1).to_pylist()
                spans: list[list] = [[] for _ in texts]
                for order, (rule, search) in enumerate(zip(rules, compiled)):
                    query = queries[rule.kind]
                    for k in range(len(texts)) if query is None else segment.candidates(query).tolist():
                        for m in search.finditer(texts[k] or ""):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                spans[k].append((m.start(), order, m.end()))
                rows = [[{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(x)] for x in spans]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
