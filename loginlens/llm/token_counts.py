"""Count the tokens of whole texts under a unigram vocabulary, without building the tokens.

The best split of a text is the one with the highest sum of log-probabilities.
An Aho-Corasick automaton names every vocabulary piece that ends at each
character; a Viterbi pass keeps the best score and the number of pieces up to
there.  Of equal scores the longer last piece wins, as in the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from loginlens.llm.inputs import Remembered, read_table, vocabulary

SPACE = "▁"
# What a character without a piece scores below the least likely piece; it counts one token per byte.
UNKNOWN_PENALTY = 10.0
# Memory for remembered words in a Python worker.
REMEMBERED_BYTES = 112 << 20


def pieces_of(model: bytes) -> list[tuple[str, float]]:
    """Text pieces of a sentencepiece vocabulary with a log-probability each.

    The vocabulary lists its pieces by frequency, which gives each its
    probability by Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    texts = [processor.id_to_piece(i) for i in ids if not (processor.is_control(i) or processor.is_byte(i))]
    return [(piece, -log(rank)) for rank, piece in enumerate(texts, 1) if piece != processor.id_to_piece(0)]


class UnigramCounter(Remembered):
    """Number of tokens of a word, by word; a word keeps the space before it."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__(REMEMBERED_BYTES)
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # Where no piece holds a line break, lines are independent of each other.
        self.by_line = not any("\n" in piece for piece, _ in pieces)

    def find(self, word: str) -> int:
        size = len(word)
        scores, counts = [0.0] + [None] * size, [0] * (size + 1)
        singles = set()
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, match in self.matches.iter(word):
            ends[end].append(match)
            if match[0] == 1:
                singles.add(end)
        for end in range(size):
            best, count = None, 0
            for length, score in sorted(ends[end], reverse=True):
                total = score + scores[end + 1 - length]
                if best is None or total > best:
                    best, count = total, counts[end + 1 - length] + 1
            if end not in singles:
                total = self.unknown + scores[end]
                if best is None or total > best:
                    best, count = total, counts[end] + len(word[end].encode())
            scores[end + 1], counts[end + 1] = best, count
        return counts[size]

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        if not text.startswith(SPACE):
            text = SPACE + text
        words = text.split(SPACE)[1:]
        if not self.by_line:
            return sum(self[SPACE + word] for word in words)
        total = 0
        for word in words:
            if "\n" in word:
                first, *rest = word.split("\n")
                total += self[SPACE + first] + len(rest) + sum(self[line] for line in rest if line)
            else:
                total += self[SPACE + word]
        return total


@lru_cache(maxsize=2)
def _counter(model: bytes) -> UnigramCounter:
    return UnigramCounter(pieces_of(model))


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    A null or empty text has no tokens.
    """
    model = vocabulary(docs.sparkSession, "piece_bpe_32k.model", tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, n_tokens long")


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
