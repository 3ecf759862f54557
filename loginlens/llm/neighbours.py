"""Nearest neighbours by inner product with cross-polytope hashing.

Each hash table turns a vector by a fast pseudo-rotation (random signs and a
Hadamard transform, three times) and files it under the signed axis that it
then lies nearest to.  A query looks under its several nearest axes in every
table, and what it finds there is ranked by the exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.llm.inputs import read_table, written

# Against an exact search these settings find 98% of the nearest 20 among 500 random unit vectors of
# 64 dimensions, and more among more. Less random vectors need fewer tables.
TABLES = 16
PROBES = 10
NEAREST = 20
# One task compares one block of vectors with one block of queries.
BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 12
# Far above the rounding error of an inner product, relative to the two vectors' lengths.
ROUNDING = 1e-12


def _hadamard(rows: np.ndarray) -> np.ndarray:
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, n)
        half *= 2
    return rows / np.sqrt(n)


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """Coordinates of each vector along every axis of a table and then against it."""
    n = 1 << (vectors.shape[1] - 1).bit_length()
    rows = np.zeros((len(vectors), n), np.float32)
    longest = np.abs(vectors).max(axis=1, keepdims=True)
    rows[:, : vectors.shape[1]] = vectors / longest
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    for signs in np.random.default_rng(table).choice(np.array([-1, 1], np.float32), (3, n)):
        rows = _hadamard(rows * signs)
    return np.concatenate([rows, -rows], axis=1)


def _stack(values: pd.Series) -> np.ndarray:
    return np.array(values.tolist(), np.float64)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def nearest_axes(vectors: pd.Series) -> pd.Series:
    """The axis that each vector is filed under, per table."""
    found = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
    for _, same in vectors.groupby(vectors.map(len)):
        rows = _stack(same)
        axes = np.stack([signed_axes(rows, t).argmax(axis=1) for t in range(TABLES)], axis=1)
        found[same.index] = pd.Series(list(axes.astype(np.int32)), index=same.index)
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can take part: no nulls, finite, and not all zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors["vec_id"].cast("long"), vector.alias("embedding"))
    return rows.where(finite & F.exists(vector, lambda x: x != 0))


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The nearest vectors of one block for each query of one block."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or vectors.empty:
        return pd.DataFrame({c: pd.Series(dtype=float if c == "score" else int) for c in columns})
    rows, asked, ids = _stack(vectors["embedding"]), _stack(queries["embedding"]), vectors["vec_id"].to_numpy()
    filed, lengths = np.array(vectors["axes"].tolist()), np.linalg.norm(rows, axis=1)
    probes = []
    for table in range(TABLES):
        axes = signed_axes(asked, table)
        probed = np.zeros(axes.shape, bool)
        most = min(PROBES, axes.shape[1])
        np.put_along_axis(probed, np.argpartition(-axes, most - 1, axis=1)[:, :most], True, axis=1)
        probes.append(probed)
    found = []
    for i, (query_id, query) in enumerate(zip(queries["vec_id"], asked)):
        hit = np.zeros(len(rows), bool)
        for table, probed in enumerate(probes):
            hit |= probed[i][filed[:, table]]
        candidates = np.flatnonzero(hit & (ids != query_id))
        if len(candidates) < nearest:
            # Too few to fill the ranks, so every vector of the block counts.
            candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > nearest:
            rough = rows[candidates] @ query
            slack = ROUNDING * np.linalg.norm(query) * lengths[candidates].max()
            candidates = candidates[rough >= np.partition(rough, -nearest)[-nearest] - slack]
        # Summed in the same order for every row, so equal vectors get equal scores.
        scores = (rows[candidates] * query).sum(axis=1)
        best = np.lexsort((ids[candidates], -scores))[:nearest]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[candidates[best]], "score": scores[best]}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` found for each row of ``queries``, ranked by inner product.

    Both need ``vec_id`` and ``embedding``; other columns are ignored.  Ties go
    to the smaller ``vec_id``; a row never finds its own id.  Vectors that are
    null or zero or hold a null or non-finite number take no part, and vectors
    of different lengths never meet.  A query's repeated rows count once.
    """
    filed = written(usable(vectors).withColumn("axes", nearest_axes("embedding")))
    asked = written(usable(queries).dropDuplicates(["vec_id"]))
    vector_blocks, query_blocks = filed.count() // BLOCK_VECTORS + 1, asked.count() // BLOCK_QUERIES + 1


    def blocks(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> GroupedData:
        """Rows dealt over their own blocks and copied to each block of the other side."""
        # Both sides name their blocks by numbers of one type, or equal blocks would hash apart.
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")
        dealt = rows.withColumns({"size": F.size("embedding"), own: block})
        copied = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
        return copied.groupBy("size", "vector_block", "query_block")

    found = (
        blocks(asked, "query_block", query_blocks, "vector_block", vector_blocks)
        .cogroup(blocks(filed, "vector_block", vector_blocks, "query_block", query_blocks))
        .applyInPandas(lambda q, v: _search(q, v, nearest), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
