"""Groups of customers that share devices, against a search that walks the links one by one."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from loginlens.operators.components import smallest_connected
from loginlens.plans.linked_customers import linked_customers, linked_groups
from loginlens.sources.tables import read_table


def expected(pairs) -> set[tuple]:
    """The groups of (customer, device) pairs by a breadth-first walk."""
    devices, customers = defaultdict(set), defaultdict(set)
    for cust, device in pairs:
        if cust in (None, "#") or cust.lower().startswith("eap"):
            continue
        devices[cust] |= {device} - {None, "#"}
        customers[device].add(cust)
    rows, seen = set(), set()
    for start in sorted(devices):
        if start in seen:
            continue
        group, front = {start}, [start]
        while front:
            near = {c for device in devices[front.pop()] for c in customers[device]} - group
            group |= near
            front += near
        seen |= group
        shared = set().union(*(devices[c] for c in group))
        rows |= {(c, min(group), len(group), len(shared)) for c in group}
    return rows


def found(df) -> list[tuple]:
    assert df.columns == ["cust_id", "group_id", "customers", "devices"]
    return sorted(map(tuple, df.collect()))


def test_a_long_chain_a_hot_device_and_odd_ids(spark):
    chain = [(f"c{(i + k) * 37 % 101:03}", f"d{i}") for i in range(60) for k in (0, 1)]
    hot = [(f"h{i}", "kiosk") for i in range(300)] * 2
    odd = [("#", "kiosk"), (None, "d1"), ("EaP7", "kiosk"), ("alone", None), ("alone", "#"), ("Alone", "x"), ("alone ", "x")]
    rows = chain + hot + odd
    random.Random(5).shuffle(rows)
    out = found(linked_groups(spark.createDataFrame(rows, "cust_id string, visitor_id string")))
    assert out == sorted(expected(rows))
    assert ("alone", "alone", 1, 0) in out


def test_no_events(spark):
    assert found(linked_groups(spark.createDataFrame([], "cust_id string, visitor_id string"))) == []


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_whole_log(spark, request, which):
    folder = request.getfixturevalue(which)
    pairs = {tuple(r) for r in read_table(spark, folder, "auth_events").select("cust_id", "visitor_id").collect()}
    assert found(linked_customers(spark, folder)) == sorted(expected(pairs))


def test_random_graphs(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    parents = {r.node: r.parent for r in smallest_connected(spark.createDataFrame(edges, "a int, b int")).collect()}
    lowest = list(range(150))
    for _ in range(150):
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert parents == {node: low for node, low in enumerate(lowest) if low < node}
