"""Byte-level BPE: the tree gives the ids of the plain encoder, and decoding gives the text back."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from loginlens.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def test_tree_equals_plain_encoder(rank_file):
    pick = random.Random(5)
    parts = ["a", "bc", "the", "'s", "'", "12", " ", "  ", "\n", "\t ", "é", "汉", "!?", " ", "\x1c", "\u0085", "🙂"]
    for leaf in (1, 3, 16):
        bpe = byte_bpe.ByteBpe(rank_file, leaf_chars=leaf)
        for _ in range(400):
            text = "".join(pick.choices(parts, k=pick.randint(0, 150)))
            ids = bpe.encode(text)
            assert ids == bpe.encoding.encode_ordinary(text)
            assert bpe.decode(ids) == text.encode()


def test_very_long_white_space(rank_file):
    bpe = byte_bpe.ByteBpe(rank_file)
    for text in ("a" + " " * 70000 + "b", "a" + "\n " * 40000 + "\u3000b\x1f c", "x" + "\t" * 65536 + "y" + " " * 65540):
        assert bpe.encode(text) == bpe._tokens(text) == bpe.encoding.encode_ordinary(text)
    # The plain encoder's pattern fails on a run of this length.
    text = "a" + " " * 1_200_000 + "b"
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_odd_documents_round_trip(odd_docs, rank_file):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    plain = byte_bpe.ByteBpe(rank_file).encoding
    rows = byte_bpe.encode_and_decode(odd_docs).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == texts
    assert {r.doc_id: r.ids for r in rows} == {d: plain.encode_ordinary(t) for d, t in texts.items()}
    for r in byte_bpe.encoding_digests(odd_docs).collect():
        ids = plain.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_no_documents(no_docs):
    assert byte_bpe.encoding_digests(no_docs).collect() == []
