"""Find and drop documents whose texts are equal but for the case of A-Z.

Two passes over a Bloom filter: the first marks every filter place that more
than one document hits, the second tests each document against these marks.
Only documents with all places marked can have a copy, and only they are
shuffled; the rest pass straight through.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.llm.inputs import read_table, written

BITS_PER_DOCUMENT = 16
# 64 MB: the most that is broadcast. A filter too small for its corpus only shuffles more rows.
MOST_BITS = 1 << 29

EXACT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
  doc_id = max(doc_id) OVER g AS kept, h AS text_sha256
FROM texts WINDOW g AS (PARTITION BY h)
"""


@F.pandas_udf(T.BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of each text in UTF-8 with A-Z lower-cased; null counts as empty."""
    # bytes.lower() changes the letters A-Z alone.
    return texts.map(lambda text: hashlib.sha256((text or "").encode().lower()).digest())


def _places(digests: pd.Series, bits: int) -> np.ndarray:
    """The two filter places of each digest, from its first and second seven bytes."""
    words = np.frombuffer(b"".join(d[:14] for d in digests), np.uint8).reshape(-1, 2, 7).astype(np.int64)
    return (words << np.arange(48, -1, -8)).sum(axis=2) % bits


def repeat_filter(digests: DataFrame) -> Broadcast:
    """Bit array of the Bloom filter places that at least two rows of ``digests`` hit."""
    bits = 1 << 16
    wanted = BITS_PER_DOCUMENT * digests.count()
    while bits < min(wanted, MOST_BITS):
        bits *= 2

    @F.pandas_udf("array<long>")
    def places(values: pd.Series) -> pd.Series:
        return pd.Series(list(_places(values, bits) + 1))

    # Spark's bitmap functions count from 1 and put 32,768 places in one block.
    marked = (
        digests.select(F.explode(places("digest")).alias("at"))
        .groupBy("at")
        .count()
        .where("count > 1")
        .groupBy(F.expr("bitmap_bucket_number(at)").alias("block"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(at))").alias("marks"))
    )
    found = np.zeros(bits // 8, np.uint8)
    for block, marks in marked.toLocalIterator():
        found[4096 * (block - 1) : 4096 * block] = np.frombuffer(bytes(marks), np.uint8)
    return digests.sparkSession.sparkContext.broadcast((bits, found))


def may_repeat(repeated: Broadcast):
    """Column function: whether a digest can belong to more than one row."""

    @F.pandas_udf("boolean")
    def test(digests: pd.Series) -> pd.Series:
        bits, found = repeated.value
        places = _places(digests, bits)
        return pd.Series(((found[places >> 3] >> (places & 7)) & 1 == 1).all(axis=1))

    return test


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    The row with the largest ``doc_id`` stays.  A null text equals an empty
    one.  Rows that repeat a ``doc_id`` count in ``group_size`` one by one and
    share the mark ``kept``.  Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    digests = written(docs.select(docs["doc_id"].cast("long"), text_digest(docs["text"]).alias("digest")))
    tested = digests.withColumn("again", may_repeat(repeat_filter(digests))("digest"))
    suspects = tested.where("again").drop("again")
    # Written first, so that the join below is free to split a digest that many rows share.
    groups = written(suspects.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    single = tested.where("NOT again").select("digest", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).alias("n"))
    return (
        suspects.join(groups, "digest")
        .select("digest", "doc_id", "keep_id", "group_size")
        .union(single)
        .select(
            "doc_id",
            "keep_id",
            F.col("group_size").cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row of each group of equal texts, all columns as they are.

    Of equal texts the row with the largest ``doc_id`` stays, null ids last;
    of rows equal in both, any one.
    """
    row = F.struct(*[docs[c] for c in docs.columns])
    order = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63)))
    # Written with its digest and a number, so each text is hashed once and rows are chosen without their texts.
    rows = written(
        docs.select(
            row.alias("row"),
            text_digest(docs["text"]).alias("digest"),
            F.struct(order.alias("doc_id"), F.monotonically_increasing_id().alias("at")).alias("order"),
        )
    )
    suspects = rows.where(may_repeat(repeat_filter(rows.select("digest")))("digest")).select("digest", "order")
    groups = suspects.groupBy("digest").agg(F.max("order").alias("stays"), F.count("*").alias("size"))
    groups = written(groups.where("size > 1").drop("size"))
    gone = suspects.join(groups, "digest").where("order.at != stays.at").select(F.col("order.at").alias("gone"))
    return rows.join(written(gone), F.col("order.at") == F.col("gone"), "left_anti").select("row.*")


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the copy that stays, the size of its group and the text's digest."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
