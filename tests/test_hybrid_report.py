"""Hybrid login experiment report on made-up tokens and on repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest

from loginlens.plans import hybrid
from tests.conftest import duck, rows_of_spark

DAY, NEXT = dt.date(2026, 3, 10), dt.date(2026, 3, 11)


def test_groups_count_each_goal_once(spark):
    starts = [(DAY, "A", "Hybrid-Cookied ", "treatment", "Y", 1)] * 2 + [(DAY, "B", "hybrid-cookied", "Treatment", "Y", 0)]
    starts += [(DAY, "C", "Hybrid-Uncookied", None, "Y", 0), (NEXT, "A", None, "control", None, 0)]
    statuses = [("A", DAY, "0 ", "login_endpoint_password_phone "), ("B", NEXT, "0", "x"), ("C", DAY, "1", None)]
    logins = [("A", DAY, "onboarding_ui", "Y", 2), ("A", DAY, "onboarding_ui", "Y", 2), ("C", DAY, "x", "Y", 0)]
    report = hybrid.experiment_groups(
        spark.createDataFrame(
            starts,
            "evnt_dt date, context_id string, exper_name string, pxp_test_group string, subsequent_y_n string, "
            "prepare_rvw_y_n int",
        ),
        spark.createDataFrame(statuses, "context_id string, evnt_dt date, auth_req_status string, bizeventname string"),
        spark.createDataFrame(
            logins,
            "ec_token_id string, ec_cre_dt date, last_feed_name_evnt string, official_conversion_y_n string, dones int",
        ),
    )
    assert {tuple(r) for r in report.collect()} == {
        (DAY, "hybrid-cookied", "treatment", "Y", 2, 1, 1, 1, 1, 1),
        (DAY, "hybrid-uncookied", None, "N", 1, 0, 0, 0, 0, 0),
        (NEXT, None, "control", None, 1, 0, 0, 0, 1, 0),
    }


def test_a_repeated_load_changes_nothing(spark, odd_dir, tmp_path):
    first = rows_of_spark(hybrid.hybrid_experiment_report(spark, odd_dir, warehouse=str(tmp_path)))
    assert first[1] and rows_of_spark(hybrid.hybrid_experiment_report(spark, odd_dir, warehouse=str(tmp_path))) == first


def test_effect_compares_the_groups_over_all_days(spark):
    # Made-up report rows: day, experiment, group, subsequent flag, starts and the five goals.
    rows = [
        (DAY, "a", "control", "Y", 60, 30, 0, 60, 1, 2), (NEXT, "a", "control", None, 40, 20, 0, 40, 1, 2),
        (DAY, "a", "treatment", "N", 50, 30, 0, 50, 5, 1), (DAY, "a", "other", "N", 9, 9, 9, 9, 9, 9),
        (DAY, None, "treatment", "N", 4, 1, 0, 4, 2, 2), (DAY, "b", None, "N", 7, 7, 7, 7, 7, 7),
    ]
    names = [*hybrid.GROUP_COLUMNS, "starts", *hybrid.GROUP_COUNTS]
    kinds = ["date", *["string"] * 3, *["long"] * 6]
    groups = spark.createDataFrame(rows, ", ".join(map(" ".join, zip(names, kinds))))
    found = {(r.exper_name, r.metric): tuple(r)[2:] for r in hybrid.experiment_effect(groups).collect()}
    assert set(found) == {(name, goal) for name in ("a", None) for goal in hybrid.GROUP_COUNTS}
    margin = 1.96 * (0.5 * 0.5 / 100 + 0.6 * 0.4 / 50) ** 0.5
    assert found["a", "reviewed"] == pytest.approx((100, 50, 0.5, 0.6, 0.1, 0.1 - margin, 0.1 + margin))
    assert found["a", "phone_login"] == (100, 50, 1, 1, 0, 0, 0)
    assert found[None, "reviewed"] == (0, 4, None, 0.25, None, None, None)


OUTCOMES_SQL = """
WITH day AS (SELECT * FROM auth_events WHERE evnt_dt = DATE '2026-03-27'),
latest AS (
  SELECT DISTINCT ON (context_id) context_id,
    regexp_extract_all(payload, '(?:^|&)auth_req_status=([^&]*)', 1)[1] AS status,
    regexp_extract_all(payload, '(?:^|&)bizeventname=([^&]*)', 1)[1] AS event
  FROM day WHERE biz_evnt_key = 140 AND component = 'token_service'
  ORDER BY context_id, evnt_ts_epoch DESC, evnt_ts_msecs DESC, evnt_key DESC)
SELECT DISTINCT ON (s.context_id) s.context_id, s.last_pub_cred, s.hybrid_pwd_submit_pub_cred,
  (coalesce(rtrim(l.status), '') = '0')::INT, (coalesce(lower(rtrim(l.event)), '') = 'login_endpoint_password_phone')::INT,
  (s.context_id IN (SELECT ec_token_id FROM token_logins
     WHERE last_feed_name_evnt = 'onboarding_ui' AND ec_cre_dt = s.evnt_dt))::INT,
  CASE WHEN s.context_id IN (SELECT context_id FROM day WHERE cust_id <> '#' AND context_id IS NOT NULL)
    THEN 'Loginable' ELSE 'Non-Loginable' END,
  (s.context_id IN (SELECT context_id FROM day WHERE biz_evnt_key = 37 AND component IN ('login_ui', 'challenge_ui')
     AND lower(rtrim(state_name)) = 'begin_hybrid_login' AND lower(rtrim(transition_name)) = 'prepare_hybrid'
     AND context_id IS NOT NULL))::INT,
  (SELECT max(dones) FROM token_logins t WHERE t.ec_token_id = s.context_id AND t.ec_cre_dt = s.evnt_dt)
FROM experiment_starts s LEFT JOIN latest l USING (context_id) WHERE s.evnt_dt = DATE '2026-03-27'
"""


@pytest.mark.parametrize("which", ["tables_dir", "large_dir", "odd_dir"])
def test_tokens_against_single_lookups(spark, request, which):
    d = request.getfixturevalue(which)
    rows = hybrid.hybrid_experiment_tokens(spark, d)
    assert rows.columns == hybrid.REPORT_COLUMNS
    found = rows.select(
        "context_id", "last_pub_cred", "hybrid_pwd_submit_pub_cred", "sts_success", "phone_login", "signup", "login_flag",
        "hybrid_shown", "dones",
    ).collect()
    wanted = duck(d).execute(OUTCOMES_SQL).fetchall()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == set(wanted)
    assert all(r.subsequent_y_n == "N" for r in rows.collect() if (r.exper_name or "").strip().lower() == "hybrid-uncookied")
