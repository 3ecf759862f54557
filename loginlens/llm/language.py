"""Identify the language of a text with multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.inputs import read_table

BUCKETS = 1 << 15
# Labelled texts to learn from, per language, chosen by a hash of their id.
TRAINING_TEXTS = 2000
UNKNOWN = "und"
LEAST_SCORE = 0.5
# Characters looked at in one numpy pass; longer texts go through in parts.
PART_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to itself for letters, to a space for all else; later planes count as letters."""
    codes = np.arange(1 << 16, dtype=np.uint32)
    codes[[not unicodedata.category(chr(c)).startswith("L") for c in range(1 << 16)]] = 32
    return codes


def _parts(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``PART_CHARS``, longer ones in parts that share two characters, with their rows."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text) - 2), PART_CHARS):
            parts.append(text[start : start + PART_CHARS + 2].lower())
            rows.append(row)
            size += len(parts[-1])
            if size >= PART_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every trigram of every text, and the place where each text's trigrams start.

    Digits and signs count as spaces.  Bucket ``BUCKETS`` takes the trigrams
    without a letter and those that would span two texts; it has no weight.
    """
    sizes = np.array([len(text) + 2 for text in texts])
    ends = np.cumsum(sizes)
    codes = np.frombuffer("  ".join([*texts, "  "]).encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 1 << 16, _letters()[np.minimum(codes, 0xFFFF)], codes)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    mixed = a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)
    buckets = (mixed * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int32)
    buckets[(a == 32) & (b == 32) & (c == 32)] = BUCKETS
    buckets[ends - 1] = buckets[ends - 2] = BUCKETS
    return buckets, ends - sizes


@dataclass(frozen=True)
class Model:
    """Log-probability of each language and, per language, of each trigram bucket."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> tuple[list[str], np.ndarray]:
        """Language and posterior probability of each text; ``und`` and 0 where nothing can be said."""
        known = [isinstance(text, str) and any(map(str.isalpha, text)) for text in texts]
        totals = np.tile(self.priors, (len(texts), 1))
        for rows, parts in _parts([text if use else "" for text, use in zip(texts, known)]):
            buckets, starts = trigram_buckets(parts)
            for i, weights in enumerate(self.weights):
                np.add.at(totals[:, i], rows, np.add.reduceat(weights[buckets], starts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = totals.argmax(axis=1)
        scores = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if use else UNKNOWN for b, use in zip(best, known)], np.where(known, scores, 0.0)


def _trigram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = np.zeros(BUCKETS + 1, np.int64)
            for _, parts in _parts(texts.tolist()):
                counts += np.bincount(trigram_buckets(parts)[0], minlength=BUCKETS + 1)
            used = np.flatnonzero(counts[:BUCKETS])
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})


def train(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> Model:
    """Learn from about ``texts_per_language`` rows of each ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows without a text or a language teach nothing.  Without any other row
    the model knows no language and answers ``und``.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.empty(0), np.empty((0, BUCKETS + 1)))
    size = F.create_map(*[F.lit(value) for pair in sizes.items() for value in pair])[F.col("lang")]
    counted = (
        labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * size < texts_per_language * (1 << 20))
        .select("lang", "text")
        .mapInPandas(_trigram_counts, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.ones((len(languages), BUCKETS))
    np.add.at(counts, (np.searchsorted(languages, counted["lang"]), counted["bucket"].to_numpy(int)), counted["n"])
    weights = np.zeros((len(languages), BUCKETS + 1))
    weights[:, :BUCKETS] = np.log(counts / counts.sum(axis=1, keepdims=True))
    priors = np.array([sizes[lang] for lang in languages], float)
    return Model(languages, np.log(priors / priors.sum()), weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def predictor(docs: DataFrame):
    """Column function for the language of a text, learned from the labelled part of ``docs``.

    It gives a struct of ``lang_pred`` and ``score``, the posterior probability.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where(~held_out(docs["doc_id"]))))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = model.value.predict(texts)
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return predict


def identify(docs: DataFrame) -> DataFrame:
    """Predicted language of every row of ``docs`` (``doc_id``, ``text``, ``lang``); other columns are ignored.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no
    letter.  ``lang`` is only learned from, never read for a prediction.
    """
    found = docs.select(
        "doc_id", held_out(docs["doc_id"]).alias("held_out"), predictor(docs)(docs["text"]).alias("found")
    )
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is identified with a score of at least ``LEAST_SCORE``."""
    found = predictor(docs)(docs["text"])
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= LEAST_SCORE))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    return identify(read_table(spark, tables_dir, "documents"))
