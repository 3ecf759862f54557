"""Group spelling variants: link rare words to a far more frequent word that differs in one character.

Words are found through an index of variable-length grams.  The dictionary
holds the grams that are frequent in the vocabulary; at every place of a word
the index takes the shortest gram that isn't frequent.  Common beginnings like
``inter`` thus get longer, rarer grams, and the lists of words that share a
gram stay short.

A change of one character only affects the grams that cover its place.  If a
word has ``k`` grams over its busiest place, then of any ``k + 1`` of its grams
one is found in each near word.  Both words of a near pair therefore share one
of their ``k + 1`` rarest grams, and only these lists are merged.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.inputs import read_table, written

LEAST_CHARACTERS = 6
LEAST_OCCURRENCES = 5
# A form has at least this many times the occurrences of its variant.
FORM_RATIO = 5
# One of this many pairs of a document and a word loses a character.
SLIP_EVERY = 199

SHORTEST_GRAM = 2
# Shorter than any word, so that one change never affects all grams of a word.
LONGEST_GRAM = LEAST_CHARACTERS - 1
# At most this many grams of one length are frequent, whatever the vocabulary: 400,000 in all, some 40 MB.
FREQUENT_GRAMS = 100_000
# Grams in fewer words need no extension.
SHORT_LIST = 16
# Gram frequencies are kept in this many places, 4 MB; grams that share one only get a less exact order.
FREQUENCY_PLACES = 1 << 20

RUNS = regex.compile("[a-zÀ-ÿ]+")


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of each word of at least 6 characters over all texts.

    Words are runs of Latin letters with A-Z lower-cased.  In one of 199 pairs
    of a document and a word, picked by checksum, the word loses one character,
    which plants slips of the pen.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                # lower() of bytes changes the letters A-Z alone.
                runs = Counter(RUNS.findall((text.as_py() or "").encode().lower().decode()))
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in runs.items():
                    if len(word) >= LEAST_CHARACTERS:
                        check = zlib.crc32(word.encode(), start)
                        if check % SLIP_EVERY == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1 :]
                            if len(word) < LEAST_CHARACTERS:
                                continue
                        found[word] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

    counted = docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> DataFrame:
    """``(gram, words)``: how often each gram of 2 to 5 characters begins at a place of a word.

    An end mark closes each word and counts as a character.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for word in batch[0].to_pylist():
                word += "$"
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                    found.update(word[i : i + size] for i in range(len(word) - size + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "words"]
            )

    return words.select("word").mapInArrow(count, "gram string, words long").groupBy("gram").agg(F.sum("words").alias("words"))


def gram_dictionary(words: DataFrame) -> Broadcast:
    """The frequent grams, and the frequencies by which grams are ordered; both of bounded size."""
    counts = written(gram_counts(words))
    places = counts.where(F.length("gram") == SHORTEST_GRAM).agg(F.sum("words")).first()[0] or 0
    # No more than FREQUENT_GRAMS grams of one length can each begin at this many of the places.
    frequent = max(SHORT_LIST, places // FREQUENT_GRAMS)
    grams = {r.gram for r in counts.where(F.col("words") > frequent).select("gram").toLocalIterator()}
    rank = np.zeros(FREQUENCY_PLACES, np.float32)
    place = F.pmod(F.crc32(F.col("gram").cast("binary")), F.lit(FREQUENCY_PLACES))
    for r in counts.groupBy(place.alias("place")).agg(F.sum("words").alias("words")).toLocalIterator():
        rank[r.place] = r.words
    return words.sparkSession.sparkContext.broadcast((grams, rank))


def variable_grams(word: str, frequent: set[str]) -> tuple[list[str], int]:
    """The gram at each place of ``word``, and the most grams that one changed character can affect."""
    closed = word + "$"
    grams, cover = [], [0] * (len(closed) + 1)
    for i in range(len(word)):
        size = SHORTEST_GRAM
        while size < LONGEST_GRAM and i + size < len(closed) and closed[i : i + size] in frequent:
            size += 1
        grams.append(closed[i : i + size])
        cover[i] += 1
        cover[i + size] -= 1
    most = covering = 0
    for change in cover:
        covering += change
        most = max(most, covering)
    return grams, most


def index_entries(words: DataFrame, dictionary: Broadcast) -> DataFrame:
    """``(gram, nth, word, n)``: each word under as many of its rarest grams as a near word can't miss.

    ``nth`` tells repeated grams of a word apart.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, rank = dictionary.value
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                grams, affected = variable_grams(word, frequent)
                seen, keys = Counter(), []
                for gram in grams:
                    seen[gram] += 1
                    keys.append((float(rank[zlib.crc32(gram.encode()) % FREQUENCY_PLACES]), gram, seen[gram]))
                rows += [(gram, nth, word, n) for _, gram, nth in sorted(keys)[: affected + 1]]
            yield pd.DataFrame(rows, columns=["gram", "nth", "word", "n"])

    return words.select("word", "n").mapInPandas(entries, "gram string, nth int, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``words`` that differ in exactly one character, both ways round.

    The character may be inserted, deleted or replaced.  ``words`` holds
    distinct words with their occurrences ``n``.
    """
    # Written first, so that the join is free to split a gram that many words share.
    index = written(index_entries(words, gram_dictionary(words)))
    other = index.select("gram", "nth", F.col("word").alias("near"), F.col("n").alias("near_n"))
    alike = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    return index.join(other, ["gram", "nth"]).where(alike).select("word", "near", "near_n").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``(word, form)`` links to their ends: ``(word, root)``.

    Each pass doubles the length of the links.  A form is several times as
    frequent as its word, so chains are short and never close.
    """
    links = written(forms.select("word", F.col("form").alias("root")))
    while True:
        step = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = written(links.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if longer.where("further IS NOT NULL").isEmpty():
            return longer.select("word", "root")
        links = longer.drop("further")


def variants(docs: DataFrame) -> DataFrame:
    """One row per word of ``docs``: its more frequent form, the end of that chain, and its near words.

    Words have at least 6 characters and 5 occurrences; see ``word_counts``.
    The form is the near word with the most occurrences, of equal ones the
    first in code-point order, if it occurs at least 5 times as often.

    * Null and empty texts have no words; long texts are read whole.
    * Repeated rows count again.  A null ``doc_id`` counts as an empty one.
    * Other columns are ignored.  An empty table has no words.
    """
    words = written(word_counts(docs).where(F.col("n") >= LEAST_OCCURRENCES))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    linked = written(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(-F.col("best.rank") >= FORM_RATIO * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("n"))).alias("to"),
        )
    )
    ends = roots(linked.where("to IS NOT NULL").select("word", "to.form"))
    return linked.join(ends, "word", "left").select(
        "word",
        F.col("to.form").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        F.col("to.n").alias("form_n"),
    )


def variants_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return variants(read_table(spark, tables_dir, "documents"))
