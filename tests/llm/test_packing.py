"""Packing: token ids equal the tokenizer's own, pieces are whole, sequences are gapless and well filled."""

from __future__ import annotations

import os
import random
import zlib
from sys import getsizeof

import numpy as np
from tokenizers import Tokenizer

from loginlens.llm import packing
from loginlens.llm.inputs import Remembered


def _own_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [[*e.ids, 1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def _check_layout(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_pieces_hold_the_tokenizers_ids(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    ids = dict(zip(texts, _own_ids(texts.values())))
    rows = packing.pack(packing.token_pieces(odd_docs)).collect()
    want = {
        (d, n): (at, len(i[at : at + 4096]), zlib.crc32(np.array(i[at : at + 4096], "<u4").tobytes()))
        for d, i in ids.items()
        for n, at in enumerate(range(0, len(i), 4096))
    }
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    _check_layout(rows, 4096)


def test_real_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    texts = docs.collect()
    want = sorted((r.doc_id, len(i)) for r, i in zip(texts, _own_ids([r.text for r in texts])))
    rows = packing.packed_documents(spark, odd_dir).collect()
    got = {}
    for r in rows:
        got[r.doc_id] = got.get(r.doc_id, 0) + r.length
    assert sorted(got.items()) == want
    tokens = sum(got.values())
    assert _check_layout(rows, 4096) <= 1.03 * tokens / 4096 + 8


def test_no_documents(no_docs):
    assert packing.pack(packing.token_pieces(no_docs)).collect() == []


def test_bins_match_a_plain_best_fit():
    pick = random.Random(3)
    lengths = [pick.choice([1, 5, 10, pick.randint(1, 100), 100]) for _ in range(3000)]
    for most in (1, 7, 10_000):
        bins, open_bins, opened = packing.OpenBins(100, most), {}, 0
        for n in lengths:
            got, offset = bins.place(n)
            fits = [room for room in open_bins.values() if room >= n]
            if fits:
                assert open_bins[got] == min(fits)
            else:
                if len(open_bins) >= most and n < 100:
                    fullest = min(open_bins.values())
                    gone = [b for b in open_bins if open_bins[b] == fullest and b not in sum(bins.bins, [])]
                    del open_bins[gone[0]]
                assert got == opened
                opened += 1
                open_bins[got] = 100
            assert offset == 100 - open_bins[got]
            open_bins[got] -= n
            if not open_bins[got]:
                del open_bins[got]
            assert len(open_bins) <= most


def test_remembered_words_stay_within_their_memory():
    class Doubled(Remembered):
        def find(self, word):
            return (word * 2).encode()

    # Made-up words: many, some very long ones, and one that keeps coming back.
    words = Doubled(1 << 20)
    for i in range(30_000):
        word = f"汉字{i}" * (1 + i % 50 * 40)
        assert words[word] == (word * 2).encode() and words["often"] == b"oftenoften"
        assert words.size <= words.half
        assert "often" in words
    assert sum(getsizeof(k) + getsizeof(v) for part in (words, words.older) for k, v in part.items()) <= 1 << 20
