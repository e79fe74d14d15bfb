"""Hashes of word n-grams for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_PLACES = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)
WORDS = len(_PLACES)  # in an n-gram

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MARKS = _SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread permutation of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _folded(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and Latin-1 letters in UTF-8."""
    upper = (data >= 0x41) & (data <= 0x5A)
    if len(data) > 1:
        upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + upper * np.uint8(0x20)


def word_hashes(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and the number of words before each text (one more entry than texts).

    Words stand between ASCII white space; with ``fold``, case and ASCII marks do not count either.
    """
    texts = texts.cast(pa.string())
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = (edges - edges[0]).astype(np.int64)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
    letter = ~(_MARKS if fold else _SPACE)[data]
    # A word starts after a separator or at a text's first byte, and ends likewise.
    open_, shut = letter.copy(), letter.copy()
    open_[1:] &= ~letter[:-1]
    shut[:-1] &= ~letter[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    open_[inner] = letter[inner]
    shut[inner - 1] = letter[inner - 1]
    starts, ends = np.flatnonzero(open_), np.flatnonzero(shut) + 1
    # Polynomial hashes by differences of one running sum, shifted back to each word's own start.
    terms = (_folded(data) if fold else data).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms * _powers(_BASE, len(data)), dtype=np.uint64)])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return mixed((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, edges)


def word_ngrams(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word windows, and the number of windows before each text.

    A text of one to four words counts as one window; one without words has none.
    """
    words, before = word_hashes(texts, fold)
    sizes = np.diff(before)
    windows = np.where(sizes >= WORDS, sizes - WORDS + 1, np.minimum(sizes, 1))
    edges = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(edges[-1]) + np.repeat(before[:-1] - edges[:-1], windows)
    end = np.repeat(before[1:], windows)
    out = np.zeros(len(at), np.uint64)
    for k, place in enumerate(_PLACES):
        inside = at + k < end
        out += np.where(inside, words[np.minimum(at + k, len(words) - 1)] * place, np.uint64(0)) if len(at) else out
    return mixed(out), edges
