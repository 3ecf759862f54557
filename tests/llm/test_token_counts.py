"""Token counts against the tokenizer library's own unigram model over the same pieces."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from loginlens.llm import token_counts


def _plain(pieces):
    """The library's unigram tokenizer, with the byte pieces that count unknown characters."""
    unknown = ("<unk>", min(s for _, s in pieces))
    tokens = [unknown, *pieces, *((f"<0x{b:02X}>", min(s for _, s in pieces)) for b in range(256))]
    tokenizer = Tokenizer(models.Unigram(tokens, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return tokenizer


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return token_counts.pieces_of(f.read())


def test_documents(spark, odd_docs, no_docs, odd_dir, pieces):
    plain = _plain(pieces)
    for docs in (odd_docs, spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id < 300")):
        texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect() if len(r.text or "") < 10**5}
        want = {d: len(plain.encode(t).ids) for d, t in texts.items()}
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()}
        assert {d: got[d] for d in want} == want
    assert token_counts.count_tokens(no_docs).collect() == []


def test_ties_go_as_in_the_tokenizer():
    pick = random.Random(2)
    for _ in range(30):
        words = {"".join(pick.choices("ab▁", k=pick.randint(1, 4))) for _ in range(12)} | {"a", "b", "▁"}
        # Whole scores make many splits tie.
        pieces = [(w, float(-pick.randint(1, 4) * len(w))) for w in sorted(words) if "▁" not in w[1:]]
        plain, counter = _plain(pieces), token_counts.UnigramCounter(pieces)
        for _ in range(50):
            text = "".join(pick.choices("aabb c\n", k=pick.randint(0, 12)))
            assert counter.count(text) == len(plain.encode(text).ids), (text, pieces)
