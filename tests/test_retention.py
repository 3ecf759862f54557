"""Weekly retention on made-up logins and against its statement."""

from __future__ import annotations

import datetime as dt

from loginlens.plans import retention
from tests.conftest import assert_same, duck

DAY = dt.date(2026, 3, 2)


def test_weeks_count_from_the_first_login(spark):
    logins = [("a", 0), ("a", 0), ("a", 6), ("a", 7), ("a", 13), ("a", 21), ("b", 0), ("c", 3), ("c", 10), ("A", 3)]
    logins += [("#", 0), (None, 0), ("eap-1", 0), ("EAP2", 9)]
    rows = [(cust, DAY + dt.timedelta(days=day),) for cust, day in logins]
    found = retention.retention(spark.createDataFrame(rows, "cust_id string, evnt_dt date"))
    assert {((r.cohort_dt - DAY).days, r.weeks_later, r.customers, r.cohort_size) for r in found.collect()} == {
        (0, 0, 2, 2), (0, 1, 1, 2), (0, 3, 1, 2), (3, 0, 2, 2), (3, 1, 1, 2),
    }


def test_retention_equals_its_statement(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        assert_same(retention.login_retention(spark, folder), duck(folder), retention.LOGIN_RETENTION_SQL)
