"""Web login reports on made-up sessions: submit errors, success trend, regions, stages and top reasons."""

from __future__ import annotations

import datetime as dt
from loginlens.plans import web_login_jobs as jobs

DAY = dt.date(2026, 3, 10)


def test_sessions_without_a_submit_error_keep_their_reason(spark, tables_dir):
    shared = ["user_session_guid", "flow_stage", "last_error_trsntn_state", "flow_stage_ul", "last_error_trsntn_state_ul"]
    found = jobs.login_submit_error_reasons(spark, tables_dir)
    dropoff = {tuple(r) for r in jobs.login_dropoff_query(spark, tables_dir).select(*shared).collect()}
    rows = found.collect()
    assert len(rows) == len(dropoff) and any(r.login_submit_error != "#" for r in rows)
    assert all(tuple(r[c] for c in shared) in dropoff for r in rows if r.login_submit_error == "#")
