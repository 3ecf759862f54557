"""Nearest neighbours against an exact search, with ties and vectors that take no part."""

from __future__ import annotations

import numpy as np
import pytest

from loginlens.llm import neighbours


def _exact(ids, rows, asked, k=20):
    found = {}
    for q in asked:
        scores = (rows * rows[ids == q][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


def test_recall_and_scores(spark, tables_dir):
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where("embedding IS NOT NULL").toPandas()
    ids, rows = table["vec_id"].to_numpy(), np.array(table["embedding"].tolist(), float)
    want = _exact(ids, rows, ids[ids % 20 == 0])
    got = {}
    for r in neighbours.nearest_embeddings(spark, tables_dir).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got.keys() == want.keys()
    hits = 0
    for q, near in want.items():
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
        exact = dict(near)
        hits += sum(v in exact for v, _ in got[q])
        assert all(abs(exact[v] - s) < 1e-12 for v, s in got[q] if v in exact)
    assert hits >= 0.9 * 20 * len(want)


def test_few_vectors_are_all_found(spark):
    rows = np.random.default_rng(5).normal(size=(18, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table).orderBy("query_id", "rank").collect()
    got = {q: [r.vec_id for r in found if r.query_id == q] for q in range(18)}
    assert got == {q: [i for i, _ in near] for q, near in _exact(np.arange(18), rows, range(18)).items()}


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_vectors(spark, monkeypatch, many_partitions):
    # Made-up vectors: many copies, and some that take no part.
    nan, inf = float("nan"), float("inf")
    rows = [(i, [0.1, 0.2, 0.3], 0) for i in range(50)] + [(100, [1e300, 0.0, 0.0], 0)]
    rows += [(200, None, 0), (201, [0.0] * 3, 0), (202, [nan, 1.0, 1.0], 0), (203, [1.0, None, 1.0], 0)]
    rows += [(204, [inf] * 3, 0)]
    rows += [(300, [1.0, 2.0], 0), (301, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, axes int")
    for size in (1 << 14, 7):
        monkeypatch.setattr(neighbours, "BLOCK_VECTORS", size)
        found = neighbours.nearest_vectors(table, table.where("vec_id IN (0, 3, 200, 201, 300)"), 5).collect()
        by_query = {q: [r.vec_id for r in found if r.query_id == q] for q in {r.query_id for r in found}}
        assert by_query == {0: [100, 1, 2, 3, 4], 3: [100, 0, 1, 2, 4]}
    assert neighbours.nearest_vectors(table.where("vec_id < 0"), table.where("vec_id < 0")).collect() == []
