"""Encode whole texts with a byte-level BPE vocabulary and decode them again.

Encoding is a tree reduction: a text is halved until the parts are short, each
part is encoded on its own, and neighbours are joined by encoding a window
around the cut anew.  The window grows until both of its ends lie where the
split pattern always starts a new match, so no token outside can change.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from loginlens.llm.inputs import read_table, vocabulary

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
FIRST_WINDOW = 32


class ByteBpe:
    # No match of the pattern runs from another character into white space, and none looks back.
    # \S and \s leave out the control characters that the two regular expression engines class differently.
    BREAK = re.compile(r"[^\s\x1c-\x1f\x85](?=[ \n\t\r])")

    # White space as the pattern's \s knows it.
    LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{65536,}")

    def __init__(self, file: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
        self.leaf_chars = leaf_chars
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.digits = [str(i) for i in range(len(self.token_bytes))]

    def _tokens(self, text: str) -> list[int]:
        """Encode a text in one go.

        Very long white space would exhaust the pattern's stack.  The pattern
        takes it as one match, but for its last character if a text follows.
        """
        ids, at = [], 0
        for run in self.LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : run.start()])
            ids += self.encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:]) if at else self.encoding.encode_ordinary(text)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self._tokens(text[start:end])
        cut = (start + end) // 2
        left, right = self._encode(text, start, cut), self._encode(text, cut, end)
        low, high = self._window(text, start, cut, end)
        self._drop(left, len(text[low:cut].encode()), from_end=True)
        self._drop(right, len(text[cut:high].encode()), from_end=False)
        left += self._tokens(text[low:high])
        left += right
        return left

    def _window(self, text: str, start: int, cut: int, end: int) -> tuple[int, int]:
        """The nearest places around ``cut`` where a new match always starts, or the ends of the part."""
        size, low, high = FIRST_WINDOW, start, end
        while cut - size > start:
            if found := [m.end() for m in self.BREAK.finditer(text, cut - size, cut)]:
                low = found[-1]
                break
            size *= 2
        size = FIRST_WINDOW
        while cut + size < end:
            if found := self.BREAK.search(text, cut, cut + size):
                high = found.end()
                break
            size *= 2
        return low, high

    def _drop(self, ids: list[int], n_bytes: int, from_end: bool) -> None:
        """Remove the tokens that cover ``n_bytes`` at one end of ``ids``."""
        n = 0
        while n_bytes > 0:
            n += 1
            n_bytes -= len(self.token_bytes[ids[-n] if from_end else ids[n - 1]])
        if n:
            del ids[slice(-n, None) if from_end else slice(n)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _byte_bpe(file: bytes) -> ByteBpe:
    return ByteBpe(file)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``ids`` (the tokens of ``text``) and ``decoded`` (the bytes these give back).

    A null text counts as empty, which has no ids.  Other columns are ignored.
    """
    return _mapped(docs, tokenizer_dir, "doc_id long, ids array<int>, decoded binary", lambda bpe, ids, raw: (ids, raw))


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like ``encode_and_decode``, with counts and digests in place of the ids and bytes themselves."""

    def digest(bpe: ByteBpe, ids: list[int], raw: bytes) -> tuple[int, str, str]:
        listed = ",".join(map(bpe.digits.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(raw).hexdigest()

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _mapped(docs, tokenizer_dir, schema, digest)


def _mapped(docs: DataFrame, tokenizer_dir: str | None, schema: str, result) -> DataFrame:
    file = vocabulary(docs.sparkSession, "byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "binary": pa.binary()}
    types = [kinds[column.split()[1]] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _byte_bpe(file.value)
        for batch in batches:
            rows = []
            for text in batch[1]:
                ids = bpe.encode(text.as_py() or "")
                rows.append(result(bpe, ids, bpe.decode(ids)))
            columns = list(zip(*rows)) or [()] * (len(names) - 1)
            arrays = [batch[0], *(pa.array(c, k) for c, k in zip(columns, types[1:]))]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    return encoding_digests(read_table(spark, tables_dir, "documents"))
