"""Whole-text tokenization with vocabulary files of the ``tokenizers`` library.

Both supported kinds of byte-pair vocabulary never merge across white space, so
a text's ids are the ids of its chunks between white space, one after another.
A corpus repeats its chunks, so an ``Encoder`` keeps the ids of those it has
met. New chunks are split by the vocabulary's own pattern and merged by the
library's model. A chunk beyond Latin-1 takes the library's full path, where
normal forms and Unicode versions matter.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# Unicode White_Space, as the vocabularies' patterns see it.
SPACE = "\x09-\x0d \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Chunks remembered by one Python worker (about 150 bytes each); past it the memory starts anew.
REMEMBERED = 1 << 20


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell a byte by its own Latin-1 letter if it prints, else by one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


class Encoder(dict):
    """Encodes texts to unsigned 32-bit ids in the machine's (little-endian) byte order, without special tokens.

    As a dict it maps every chunk met so far to its ids.
    """

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.remembered = remembered
        # A vocabulary with word ends drops white space and case; a byte-level one keeps both.
        self.word_ends = bool(self.model.end_of_word_suffix)
        if self.word_ends:
            chunks = f"[^{SPACE}]+"
            pieces = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
        else:
            chunks = f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
            pieces = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.chunks = re.compile(chunks).findall
        self.pieces = regex.compile(pieces).findall

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = self._ids(chunk)
        return ids

    def _ids(self, chunk: str) -> bytes:
        """Ids of a chunk not met before."""
        if chunk[-1] in ",." and chunk[-2:-1].isalpha() and chunk[-2] < "\u0100":  # a letter and a mark never merge
            return self[chunk[:-1]] + self._merged([chunk[-1]])
        if not (chunk.isascii() or max(chunk) < "\u0100"):
            return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        if self.word_ends:
            chunk = chunk.lower()
        word = chunk.removeprefix(" ")
        if word.isascii() and word.isalpha():
            return self._merged([chunk.replace(" ", _LETTERS[0x20])])
        return self._merged(
            [piece.encode().decode("latin-1").translate(_LETTERS) for piece in self.pieces(chunk)]
        )

    def _merged(self, pieces: list[str]) -> bytes:
        return array("I", [token.id for piece in pieces for token in self.model.tokenize(piece)]).tobytes()

    def _split(self, text: str) -> list[str]:
        if self.word_ends and (text.isascii() or max(text) < "\u0100"):
            text = text.lower()  # fewer chunks to remember; beyond Latin-1 the library knows better
        return self.chunks(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every whole text as bytes; a null text has none."""
        if len(self) > self.remembered:
            self.clear()
        return [b"".join(map(self.__getitem__, self._split(text))) if text else b"" for text in texts]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder for a vocabulary file; its memory lasts from task to task."""
    return Encoder(vocabulary)
