"""Token ids: equal to the library's own, exact round trips, and packing against a plain search."""

import os
import random

import numpy as np
import pytest

from pitchstar.llm import id_blocks, packing
from pitchstar.llm.encoding import Encoder
from pitchstar.session import new_work_folder


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Letters, marks, white space and special strings, mixed at random for the test.
ALPHABET = [*"abAB 's'll ,._09\n\n\t\r\x0b\x1c\x85\xa0\xb2\xbd\xb5\xaa\xe9\xc9\xdf\x00\u0130\u03a3\u0301\u3000\u6f22", "<|endoftext|>", "  "]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_librarys(name):
    rng = random.Random(1)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 30))) for _ in range(3000)]
    own = Encoder(vocabulary(name), remembered=500)
    expected = own.tokenizer.encode_batch(texts, add_special_tokens=False)
    for at in range(0, len(texts), 100):
        for ids, whole in zip(own.encode(texts[at : at + 100]), expected[at : at + 100]):
            assert np.frombuffer(ids, "<u4").tolist() == whole.ids


@pytest.mark.parametrize("by_bits", [False, True])
def test_planes_round_trip(by_bits):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint64).astype("<u4")
    assert (id_blocks.from_planes(id_blocks.to_planes(ids, by_bits), len(ids), by_bits) == ids).all()


@pytest.mark.parametrize("by_bits", [False, True])
def test_files_give_back_all_ids_in_order(spark, odd, by_bits):
    folder = new_work_folder(spark, "ids-test")
    id_blocks.write_ids(odd, folder, vocabulary("word_bpe_49k.json"), end_id=2, block_ids=1000, chunk_ids=5000, by_bits=by_bits)
    rows = id_blocks.read_ids(spark, folder).orderBy("start").collect()
    encode = Encoder(vocabulary("word_bpe_49k.json")).encode
    docs = sorted(odd.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or ""))
    assert [r["doc_id"] for r in rows] == [r["doc_id"] for r in docs]
    at = 0
    for row, ids in zip(rows, encode([r["text"] for r in docs])):
        assert (row["start"], bytes(row["ids"])) == (at, ids + np.array([2], "<u4").tobytes())
        at += row["n_tokens"]


def test_best_fit_equals_a_plain_search():
    rng = random.Random(3)
    for _ in range(200):
        window = rng.choice([4, 7, 16, 33])
        lengths = [rng.randint(1, window) for _ in range(rng.randint(0, 60))]
        windows, offsets, opened = packing.best_fit(lengths, window)
        rooms, expected = [], 0
        for length in sorted(lengths, reverse=True):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                rooms.remove(min(fitting))
            else:
                expected += 1
            rooms.append((min(fitting) if fitting else window) - length)
        assert opened == expected
        for number in range(opened):
            at = 0
            for offset, length in sorted((o, n) for w, o, n in zip(windows, offsets, lengths) if w == number):
                assert offset == at
                at += length
            assert 0 < at <= window


def test_packing_holds_every_id_once(odd):
    rows = packing.pack(odd, vocabulary("byte_bpe_50k.json"), end_id=1, window=64, block_ids=5000).collect()
    sequences, docs = {}, {}
    for row in rows:
        assert len(row["ids"]) == 4 * row["length"]
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        docs.setdefault(row["doc_id"], []).append((row["start"], bytes(row["ids"])))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    texts = odd.where("doc_id is not null").groupBy("doc_id").agg({"text": "max", "*": "count"}).where("`count(1)` = 1")
    for doc_id, text, _ in texts.select("doc_id", "max(text)", "count(1)").limit(200).collect():
        expected = Encoder(vocabulary("byte_bpe_50k.json")).encode([text])[0] + b"\1\0\0\0" if doc_id % 50 == 0 else None
        if expected:
            assert b"".join(ids for _, ids in sorted(docs[doc_id])) == expected


def test_empty_table(spark, empty):
    folder = new_work_folder(spark, "ids-test")
    id_blocks.write_ids(empty, folder, vocabulary("word_bpe_49k.json"), end_id=2)
    assert id_blocks.read_ids(spark, folder).count() == 0
    assert packing.pack(empty, vocabulary("byte_bpe_50k.json"), end_id=1).count() == 0
