"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut only where they exceed a sequence; the pieces then go to
sequences by bounded-space best fit.  Only lengths and checksums are shuffled,
never texts or token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from loginlens.llm.inputs import Remembered, read_table, vocabulary

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Bins kept open in one task. A bin is two numbers, so this bounds a task's memory to a few hundred KB.
OPEN_BINS = 4096
# Memory for remembered words in a Python worker.
REMEMBERED_BYTES = 112 << 20

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(Remembered):
    """Token ids of words between white space, as little-endian 32-bit numbers.

    The vocabulary never joins text across white space, so a text's ids are
    its words' ids in a row.  Plain Latin words skip the tokenizer's general
    normaliser and go straight to its merge model.
    """

    WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    # Python takes these four control characters for white space, the tokenizer doesn't.
    SEPARATORS = regex.compile("[\x1c-\x1f]")

    def __init__(self, file: bytes):
        super().__init__(REMEMBERED_BYTES)
        self.tokenizer = Tokenizer.from_str(file.decode())
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # The printable stand-in that byte-level vocabularies use for each byte.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        self.stand_in = {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}

    def find(self, word: str) -> bytes:
        if max(word) < "ɐ":
            stand_in = self.stand_in
            ids = [
                token.id
                for part in self.WORD_PARTS.findall(word.lower())
                for token in self.model.tokenize("".join(map(stand_in.get, part.encode())))
            ]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def of_text(self, text: str) -> bytes:
        if self.SEPARATORS.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _word_ids(file: bytes) -> WordIds:
    return WordIds(file)


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Token counts and checksums of every document, cut into pieces of at most ``max_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and still gives one piece that holds ``end_id``.
    Repeated rows give repeated pieces.
    """
    file = vocabulary(docs.sparkSession, "word_bpe_49k.json", tokenizer_dir)
    end, width = end_id.to_bytes(4, "little"), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(file.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = words.of_text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(cut, PIECE_SCHEMA)


class OpenBins:
    """Best fit over a fixed number of open bins.

    Bit ``f`` of ``free`` is set while an open bin has exactly ``f`` places
    left, so the fullest bin that still takes a piece is the lowest set bit
    from the piece's length upward.  When all bins are in use and none fits,
    the fullest closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free, self.bins, self.opened, self.count = 0, [[] for _ in range(capacity + 1)], 0, 0

    def _take(self, room: int) -> int:
        found = self.bins[room].pop()
        if not self.bins[room]:
            self.free &= ~(1 << room)
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Number of the bin for a piece of ``length``, and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            bin_id = self._take(room)
        else:
            if self.count >= self.most and length < self.capacity:
                self._take((self.free & -self.free).bit_length() - 1)
            room, bin_id = self.capacity, self.opened
            self.opened += 1
        left = room - length
        if left:
            self.bins[left].append(bin_id)
            self.free |= 1 << left
            self.count += 1
        return bin_id, self.capacity - room


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; ``pieces`` as ``token_pieces`` returns them.

    Each task packs the pieces that hash to it, in a fixed order, so a task
    that runs again gives the same sequences.  Lengths must lie between 1 and
    ``capacity``.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, bins = TaskContext.get().partitionId() << 40, OpenBins(capacity, open_bins)
        for batch in batches:
            placed = [bins.place(n) for n in batch["length"].tolist()]
            yield batch.assign(sequence_id=[first + b for b, _ in placed], offset=[o for _, o in placed])

    return (
        pieces.repartition("doc_id", "piece")
        .sortWithinPartitions("doc_id", "piece", "ids_crc32")
        .mapInPandas(fill, PIECE_SCHEMA + ", sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack(token_pieces(read_table(spark, tables_dir, "documents")))
