"""Data quality queries, payload parsing and the raw event ingest."""

from __future__ import annotations

import pytest

from loginlens.plans import quality as q
from tests.conftest import assert_same, duck

CASES = [
    (q.late_event_days_query, q.LATE_EVENT_DAYS_SQL),
    (q.unique_key_violations, q.UNIQUE_KEY_VIOLATIONS_SQL),
    (q.payload_fields_query, q.PAYLOAD_FIELDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_reference(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_column_profile(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(q.column_profile_query(spark, d, store_statistics=False), duck(d), q.COLUMN_PROFILE_SQL)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_approx_sessions_within_tolerance(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in duck(d)
        .execute("SELECT evnt_dt, biz_evnt_key, count(DISTINCT sessn_id), count(*) FROM auth_events GROUP BY 1, 2")
        .fetchall()
    }
    got = {(r["evnt_dt"], r["biz_evnt_key"]): r for r in q.approx_distinct_sessions_daily(spark, d).collect()}
    assert set(got) == set(exact)
    for key, (sessions, rows) in exact.items():
        assert got[key]["rows_exact"] == rows
        assert abs(got[key]["sessions_approx"] - sessions) <= 0.05 * sessions


def test_payload_rules_on_made_up_rows(spark):
    from pyspark.sql import functions as F

    from loginlens.functions.payload import payload_field, payload_long

    # Made-up payloads covering the parsing rules.
    rows = [
        ("channel=web&channel=app",),
        ("tchannel=x&channel=",),
        ("a=1&channel=v=w&b=2",),
        (None,),
        ("event_time=12x",),
        ("event_time=-42&channel=é",),
        ("event_time=99999999999999999999",),
    ]
    df = spark.createDataFrame(rows, "payload string").select(
        payload_field("payload", "channel").alias("channel"), payload_long("payload", "event_time").alias("t")
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [("web", None), ("", None), ("v=w", None), (None, None), (None, None), ("é", -42), (None, None)]
    assert df.where(F.col("channel").isNull()).count() == 3
