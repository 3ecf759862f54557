"""Runs of failed logins and logins after a reset: reference statements, brute force, busy keys."""

from __future__ import annotations

import random

import pytest

from loginlens.operators.joins import next_after
from loginlens.operators.runs import gap_runs
from loginlens.plans import failed_logins
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir", "large_dir"])
def test_failed_login_runs(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(failed_logins.failed_login_runs(spark, d), duck(d), failed_logins.FAILED_LOGIN_RUNS_SQL)


def plain_runs(rows, gap):
    """Runs by walking each key's rows in time order."""
    runs, last = [], {}
    for key, ts, who in sorted(rows, key=lambda r: r[:2]):
        if key in last and ts - last[key]["to"] <= gap:
            run = last[key]
        else:
            run = last[key] = {"key": key, "from": ts, "n": 0, "who": set()}
            runs.append(run)
        run["to"], run["n"] = ts, run["n"] + 1
        run["who"] |= {who} - {None}
    return sorted((r["key"], r["from"], r["to"], r["n"], len(r["who"])) for r in runs)


@pytest.mark.parametrize("gap", [0, 1, 7, 50])
def test_runs_equal_a_walk_in_time_order(spark, gap):
    # Made-up events: a busy key, times on both sides of zero and of slot borders, repeats.
    rng = random.Random(gap)
    rows = [("busy", rng.randint(-900, 900), rng.choice(["x", "y", None])) for _ in range(300)]
    rows += [(rng.choice("abc"), rng.randint(-60, 60), "z") for _ in range(60)]
    found = gap_runs(spark.createDataFrame(rows, "ip string, ts long, who string"), ["ip"], "ts", gap, ["who"])
    assert sorted(tuple(r) for r in found.collect()) == plain_runs(rows, gap)


def test_one_busy_address_is_split(spark):
    # 60,000 failures of one address within an hour, a few of others; sizes are set low enough to count as uneven.
    # Small inputs would otherwise be joined from a single map task, which can't be split.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    events = spark.range(60_400).selectExpr(
        "IF(id < 60000, 'busy', CONCAT('ip', id)) AS buyer_ip",
        "id % 3000000 AS failed_ts",
        "CAST(id AS string) AS sessions",
        "CAST(id % 7 AS string) AS customers",
    )
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        runs = failed_logins.failure_runs(events)
        busy = [r for r in runs.collect() if r.buyer_ip == "busy"]
        plan = runs._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert [(r.failures, r.sessions, r.customers) for r in busy] == [(60_000, 60_000, 7)]
    assert "SortMergeJoin(skew=true)" in plan


def test_next_after_equals_a_search(spark):
    # Made-up events: ties in time, between sources, and on slot borders; one customer has most rows.
    rng = random.Random(3)
    who = ["busy"] * 6 + ["a", "b", "c"]
    asks = [(i, rng.choice(who), rng.randint(-200, 400)) for i in range(250)]
    logins = [(rng.choice([*who, "d"]), rng.randint(-300, 380), rng.choice("xyz")) for _ in range(120)]
    left = spark.createDataFrame(asks, "id long, cust string, ts long")
    right = spark.createDataFrame(logins, "cust string, at long, kind string")
    for span in (1, 10, 100_000):
        found = {tuple(r) for r in next_after(left, right, "cust", "ts", "at", ["at", "kind"], span).collect()}
        wanted = {
            (i, c, ts, *min(((at, kind) for k, at, kind in logins if k == c and at > ts), default=(None, None)))
            for i, c, ts in asks
        }
        assert found == wanted
