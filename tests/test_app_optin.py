"""App login events and summaries, approximate customers and opt-in events."""

from __future__ import annotations

import pytest

from loginlens.plans import app_login as a
from loginlens.plans import optin as o
from tests.conftest import assert_same, duck

CASES = [
    (a.app_login_events_query, a.APP_LOGIN_EVENTS_SQL),
    (a.app_login_summary_query, a.APP_LOGIN_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_reference(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_app_daily_rerun(spark, request, which, tmp_path):
    import datetime as dt

    from loginlens.sources.warehouse import Warehouse

    d = request.getfixturevalue(which)
    wh = str(tmp_path / "wh")
    assert_same(a.app_login_daily(spark, d, warehouse=wh), duck(d), a.APP_LOGIN_DAILY_SQL)
    Warehouse(spark, wh).set_control_date(a.APP_CONTROL, dt.date(2026, 3, 25))
    assert_same(a.app_login_daily(spark, d, warehouse=wh), duck(d), a.APP_LOGIN_DAILY_SQL)
    events = Warehouse(spark, wh).read("app_login_events").select(*a.EVENT_COLUMNS)
    assert_same(events, duck(d), a.APP_LOGIN_EVENTS_SQL)


def test_empty_control_loads_nothing(spark, tables_dir, tmp_path):
    from loginlens.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.set_control_date(a.APP_CONTROL, None)
    assert a.app_login_daily(spark, tables_dir, warehouse=wh).count() == 0
    assert wh.read("app_login_summary") is None


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_approx_customers_within_tolerance(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(
        ((r[0], r[1]), (r[2], r[3]))
        for r in duck(d)
        .execute(
            "SELECT event_date, os, count(DISTINCT cust_id), count(DISTINCT sessn_id) FROM app_sessions"
            " WHERE lower(login_success) = 'y' GROUP BY 1, 2"
        )
        .fetchall()
    )
    got = {(r["event_date"], r["os"]): r for r in a.approx_app_login_customers(spark, d).collect()}
    assert set(got) == set(exact)
    for key, (customers, sessions) in exact.items():
        assert got[key]["sessions_exact"] == sessions
        assert abs(got[key]["customers_approx"] - customers) <= 0.05 * customers


def test_approx_customers_keep_one_sketch_per_group(spark):
    day = "2026-03-01"
    rows = [(day, "iOS", f"s{i}", f"c{i % 4}", "y") for i in range(12)] + [(day, None, "t", None, "Y")] * 2
    rows += [(None, None, "u", "c1", "y"), (day, "iOS", "failed", "c9", "n")]
    sessions = spark.createDataFrame(rows, "event_date string, os string, sessn_id string, cust_id string, login_success string")
    out = a.approx_login_customers(sessions)
    assert {tuple(r) for r in out.collect()} == {(day, "iOS", 4.0, 12), (day, None, 0.0, 1), (None, None, 1.0, 1)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("sessn_id" in line for line in sketches)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_optin_events(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    assert_same(o.optin_source_daily(spark, d, warehouse=str(tmp_path / "wh")), duck(d), o.OPTIN_SOURCE_DAILY_SQL)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_app_sessions_twice(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    a.app_sessions_daily(spark, d, warehouse=str(tmp_path))
    assert_same(a.app_sessions_daily(spark, d, warehouse=str(tmp_path)), duck(d), a.APP_SESSIONS_DAILY_SQL)
