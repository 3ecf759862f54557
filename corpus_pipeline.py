"""From raw documents to packed training sequences.

Documents in no known language go, then all but one of equal texts, then all
but one of similar texts; what is left is tokenised and packed.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loginlens.llm import exact_dups, language, near_dups, packing
from loginlens.operators.reuse import checkpoint_dir
from loginlens.sources.tables import read_table


# Rows that Spark hands to a Python worker at once. Its default of 10,000 long texts fills much memory on both sides.
TEXTS_PER_BATCH = 1000


def _use_small_batches(spark: SparkSession) -> None:
    """Set the session's batch size for Python workers, which Spark reads when a stage's rows are written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is known; null texts and texts without letters go."""
    _use_small_batches(spark)
    return language.drop_unidentified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for the case of A-Z."""
    _use_small_batches(spark)
    return exact_dups.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    _use_small_batches(spark)
    return near_dups.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    _use_small_batches(spark)
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``.

    Each stage's rows are written as Parquet under ``spark.checkpoint.dir``,
    in a folder of this run, and read again by the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    root = checkpoint_dir(docs)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = f"{root}/corpus-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
