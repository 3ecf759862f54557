"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loginlens.operators.joins import asof_forward, not_in, presence_flag
from loginlens.operators.ranking import top_k_per_key
from loginlens.operators.updates import src, update_from, update_where


def brute_asof(left, right, tol):
    out = {}
    for k, ts, lid in left:
        cands = [(rts, rid) for rk, rts, rid in right if rk == k and rid != lid and ts <= rts <= ts + tol]
        if cands:
            rts, rid = min(cands)
            out[lid] = (rid, rts)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_forward_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    tol = 17
    # Made-up sessions on three devices, one of them hot, with clustered and tied times.
    keys = ["hot"] * 6 + ["a", "b"]
    right = [(rnd.choice(keys), rnd.randrange(0, 200), f"s{i}") for i in range(120)]
    left = [(rnd.choice(keys), rnd.randrange(0, 200), rnd.choice([f"s{i}" for i in range(120)] + ["x", "y"]))
            for _ in range(80)]
    left = list({lid: (k, ts, lid) for k, ts, lid in left}.values())
    ldf = spark.createDataFrame(left, "k string, ts long, id string")
    rdf = spark.createDataFrame(right, "k string, ts long, id string")
    got = {
        r["id"]: (r["match_id"], r["match_ts"])
        for r in asof_forward(ldf, rdf, [F.col("k")], "ts", "ts", "id", "id", tol).collect()
    }
    assert got == brute_asof(left, right, tol)


def brute_transitive(links):
    nxt = dict(links)
    out = {}
    for start in nxt:
        path, cur, hops = [start], nxt[start], 1
        while cur in nxt and cur not in path:
            path.append(cur)
            cur, hops = nxt[cur], hops + 1
        final = min(path[path.index(cur):]) if cur in path else cur
        out[start] = (final, hops)
    return out


def test_not_in_is_null_aware(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    keys = spark.createDataFrame([("a",)], "k string")
    assert sorted(r.k for r in not_in(df, "k", keys, "k").collect()) == ["b"]
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    assert not_in(df, "k", with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k string")
    assert not_in(df, "k", empty, "k").count() == 3


def test_presence_flag_keeps_row_count(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    keys = spark.createDataFrame([("a",), ("a",)], "k2 string")
    out = presence_flag(df, keys, [("k", "k2")], "seen")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("a", 1), ("b", 0)]


def test_top_k_per_key(spark):
    rows = [("g", i, f"r{i % 3}") for i in range(10)] + [("h", 1, "z")]
    df = spark.createDataFrame(rows, "g string, n int, r string")
    out = top_k_per_key(df, ["g"], [F.col("n").desc()], 3, rank_col="rank")
    assert sorted((r.g, r.n, r.rank) for r in out.collect()) == [("g", 7, 3), ("g", 8, 2), ("g", 9, 1), ("h", 1, 1)]


def test_update_from_assigns_null_and_keeps_rows(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id int, v string")
    source = spark.createDataFrame([(1, None), (2, "new")], "id int, v string")
    out = update_from(target, source, ["id"], {"v": src("v")}, where=F.col("id") < 2)
    assert sorted(tuple(r) for r in out.collect()) == [(1, None), (2, "y"), (3, "z")]
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "id int, v string")
    with pytest.raises(ValueError):
        update_from(target, dup, ["id"], {"v": src("v")})


def test_update_where(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "n int, v string")
    out = update_where(df, {"v": F.lit("hit")}, F.col("n") == 1)
    assert sorted((r.n or 0, r.v) for r in out.collect()) == [(0, "b"), (1, "hit")]
