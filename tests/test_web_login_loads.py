"""Web login loads: day replacement, re-runs, and a backfill that stops and resumes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loginlens.plans import web_login_jobs as w
from loginlens.sources.warehouse import Warehouse
from tests.conftest import rows_of_spark


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_daily_rerun_leaves_one_clean_run(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = rows_of_spark(w.login_dashboard_daily(spark, d, warehouse=wh))
    tables = {t: rows_of_spark(wh.read(t)) for t in (w.SUMMARY_TABLE, w.HISTORY_TABLE, w.DASHBOARD_TABLE)}
    again = w.login_dashboard_daily(spark, d, warehouse=wh)
    assert rows_of_spark(again) == first
    assert {t: rows_of_spark(wh.read(t)) for t in tables} == tables
    assert first == rows_of_spark(w.login_funnel_summary_query(spark, d))


def test_backfill_stops_and_resumes(spark, tables_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    # A first run that covers only part of the range, as if it had stopped.
    w.login_dashboard_backfill(spark, tables_dir, "2026-03-10", "2026-03-16", warehouse=wh)
    out = w.login_dashboard_backfill(spark, tables_dir, warehouse=wh)
    day = out.where(F.col("evnt_dt") == F.lit(dt.date(2026, 3, 28)))
    assert rows_of_spark(day) == rows_of_spark(w.login_funnel_summary_query(spark, tables_dir).select(*out.columns))
    done = wh.done_days(w.BACKFILL_JOB)
    assert len(done) == 29
    again = w.login_dashboard_backfill(spark, tables_dir, warehouse=wh)
    assert rows_of_spark(again) == rows_of_spark(out)
