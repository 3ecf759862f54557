"""How quality filters interact: what each removes, alone and behind others, in every possible order.

A document's failures form a bit mask.  For each mask there is one very wide
integer with a 64-bit field for every step of every order, set to 1 where that
step removes such a document.  The sum of these integers over a group of
documents then holds all step counts of the group at once.  A field would need
2**64 documents to overflow into the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginlens.llm.inputs import read_table

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A: few words, B: repeated words, C: many capitals, D: markup characters, E: copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = list(permutations(range(len(FILTERS))))
FIELD = 8  # bytes
STEPS = len(ORDERS) * len(FILTERS)
# Partial sums of a part are added in two rounds, the first spread over this many groups.
ROUNDS_SPREAD = 64

SUMS = ["documents", "good", "toxic"]
SUM_SCHEMA = "part string, documents binary, good binary, toxic binary"
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: bytes) -> int:
    """Bit mask of the filters that a text fails by itself."""
    # bytes.split() takes exactly the characters 0x20 and 0x09-0x0D for white space.
    words = text.split()
    characters = len(text) if text.isascii() else len(text.decode())
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * characters,
        len(text) != len(text.translate(None, MARKUP)),
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def judged(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its id, part, the failures of its text, and the text's digest."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for value in batch[2]:
                text = (value.as_py() or "").encode()
                masks.append(text_failures(text))
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "mask", "digest"],
            )

    part = F.coalesce(docs["lang"], F.lit("")).alias("part")
    return docs.select(docs["doc_id"].cast("long"), part, docs["text"]).mapInArrow(
        judge, "doc_id long, part string, mask int, digest binary"
    )


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents by part, labels and failure mask, copies included.

    Equal texts are counted per part and label before they meet, so a text that
    most documents share costs a few rows.
    """
    marks = labels.groupBy(labels["doc_id"].cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    same = ["digest", "part", "mask", "good", "toxic"]
    ids = (
        judged(docs)
        .join(marks, "doc_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
        .groupBy("doc_id", *same)
        .agg(F.count("*").alias("rows"))
    )
    groups = ids.groupBy(*same).agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("rows"))), F.lit(0)).alias("no_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows"))).alias("first"),
    )
    is_first = F.col("first.doc_id") == F.col("smallest")
    originals = F.col("no_id") + F.when(is_first, F.col("first.rows")).otherwise(0)
    return (
        groups.withColumn("smallest", F.min("first.doc_id").over(Window.partitionBy("digest")))
        .select(
            "part",
            "good",
            "toxic",
            F.explode(
                F.array(
                    F.struct(F.col("mask").alias("mask"), originals.alias("rows")),
                    F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("rows") - originals).alias("rows")),
                )
            ).alias("counted"),
        )
        .select("part", "good", "toxic", "counted.*")
        .where("rows > 0")
    )


@lru_cache(maxsize=1)
def outcomes() -> list[int]:
    """For each mask the wide integer of its outcomes.

    Field ``5 * i + s`` is 1 where step ``s`` of order ``i`` removes such a
    document; the field after the last step is always 1 and counts documents.
    """
    found = []
    for mask in range(1 << len(FILTERS)):
        wide = 1 << (8 * FIELD * STEPS)
        for i, order in enumerate(ORDERS):
            step = next((s for s, f in enumerate(order) if mask >> f & 1), None)
            if step is not None:
                wide |= 1 << (8 * FIELD * (len(FILTERS) * i + step))
        found.append(wide)
    return found


def _packed(total: int) -> bytes:
    return total.to_bytes(FIELD * (STEPS + 1), "little")


def _add_masks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of wide sums per part of this task."""
    wide, sums = outcomes(), {}
    for batch in batches:
        for part, good, toxic, mask, rows in batch[["part", "good", "toxic", "mask", "rows"]].itertuples(index=False):
            total = sums.setdefault(part, [0, 0, 0])
            for i, counts in enumerate((True, good, toxic)):
                if counts:
                    total[i] += int(rows) * wide[mask]
    yield pd.DataFrame([(part, *map(_packed, total)) for part, total in sums.items()], columns=["part", *SUMS])


def _add_sums(sums: pd.DataFrame) -> pd.DataFrame:
    totals = [_packed(sum(int.from_bytes(b, "little") for b in sums[c])) for c in SUMS]
    return pd.DataFrame([(sums["part"].iloc[0], *totals)], columns=["part", *SUMS])


def _unpack(sums: pd.DataFrame) -> pd.DataFrame:
    """The steps of all orders of one part, from its wide sums."""
    added = _add_sums(sums).iloc[0]
    fields = {c: np.frombuffer(added[c], "<u8").astype(np.int64) for c in SUMS}
    shape = (len(ORDERS), len(FILTERS))
    removed, good, toxic = (fields[c][:STEPS].reshape(shape) for c in SUMS)
    at = np.array(ORDERS)
    every = range(len(FILTERS))
    # As the first step a filter removes all that fail it, as the last only what nothing else removes.
    fails = np.array([removed[at[:, 0] == f, 0][0] for f in every])
    only = np.array([removed[at[:, -1] == f, -1][0] for f in every])
    shapley = np.array([removed[at == f].sum() for f in every])
    steps = {
        "kept": fields["documents"][STEPS] - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": fails[at] - removed,
        "unique_fails": only[at],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": shapley[at],
    }
    names = np.repeat(["".join(FILTERS[f] for f in order) for order in ORDERS], len(FILTERS))
    return pd.DataFrame(
        {
            "part": added["part"],
            "filter_order": names,
            "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
            **{c: v.ravel() for c, v in steps.items()},
        }
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters, and step.

    ``docs`` needs ``doc_id``, ``text`` and ``lang`` (the part), ``labels``
    needs ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.

    * A null text is empty, a null language the part ``''``; texts of any
      length are read whole.
    * A document is a copy when a smaller ``doc_id`` has the identical text.
      Rows that repeat a ``doc_id`` are counted one by one and aren't copies of
      each other; a null id is neither a copy nor an original.
    * Of repeated label rows, any that marks a document good or toxic counts.
    * An empty table has no parts and gives no rows.
    """
    partial = failures(docs, labels).mapInPandas(_add_masks, SUM_SCHEMA)
    spread = partial.withColumn("share", F.spark_partition_id() % ROUNDS_SPREAD)
    return (
        spread.groupBy("part", "share")
        .applyInPandas(_add_sums, SUM_SCHEMA)
        .groupBy("part")
        .applyInPandas(_unpack, AUDIT_SCHEMA)
    )


def audit_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of every order of the quality filters on the documents of each language."""
    return audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
