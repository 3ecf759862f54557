"""App login: classified app login page events and the app login session summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.payload import payload_field
from loginlens.functions.text import fill_missing, in_texts, is_text
from loginlens.functions.times import event_ts
from loginlens.plans.common import DEFAULT_CHECKPOINT, d
from loginlens.plans.web_login_jobs import as_warehouse
from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse

# The session table is built from the first day on.
FIRST_SESSION_CHECKPOINT = dt.date(2026, 2, 28)
APP = "mobile:app:"
# Login page groups and the login method each one stands for (None: no method).
PAGE_GROUP_METHODS = [
    ("relogin:userpreviewlogin:success", "LLS"),
    ("relogin:userpreviewlogin:success::", "LLS"),
    ("login:success:", None),
    ("signup:createaccount:success", "onboarding_autologin"),
    ("signup::mobilefirst:signupform:createaccount:success", "onboarding_autologin"),
    ("relogin:system:fingerprintlogin", "fingerprint"),
    ("relogin::pin", "pin"),
    ("relogin::pwd", "pwd"),
    ("relogin:system:nativefingerprintlogin", "fingerprint"),
    ("relogin:system:touchIDlogin", "fingerprint"),
    ("login::fulllogin", "pwd"),
    ("relogin:system:faceIDlogin", "Face_id"),
]
# Payload goals and the login method they stand for.
GOAL_METHODS = [
    ("face_id", ["login_face", "login_biometric_face"]),
    ("fingerprint", ["login_native_fp", "login_fp", "login_biometric_fp"]),
    ("pin", ["login_pin"]),
    ("pwd", ["login_pwd", "login_phone_pwd"]),
    ("onboarding_autologin", ["createaccount_success", "success"]),
]
EVENT_COLUMNS = [
    "event_date", "sessn_id", "evnt_key", "page_name", "evnt_ts", "os", "goal", "login_method", "login_method_2",
    "page_group", "geo_cntry", "cust_id", "region", "app_version",
]
SUMMARY_DIMS = [
    "event_date", "first_login_method", "last_login_method", "login_success", "os", "country", "region",
    "xo_session", "app_version",
]
SESSION_COLUMNS = [
    "event_date", "sessn_id", "cust_id", "first_login_method", "last_login_method", "login_success", "os", "country",
    "region", "app_version",
]
SUMMARY_COLUMNS = SUMMARY_DIMS + ["distinct_starts", "starts", "distinct_dones", "dones", "cust_count"]


def _page_method() -> Column:
    expr = None
    for group, method in PAGE_GROUP_METHODS:
        if method is None:
            continue
        cond = is_text("page_group", APP + group)
        expr = F.when(cond, F.lit(method)) if expr is None else expr.when(cond, F.lit(method))
    return expr


def _goal_method() -> Column:
    expr = None
    for method, goals in GOAL_METHODS:
        cond = in_texts("goal", goals)
        expr = F.when(cond, F.lit(method)) if expr is None else expr.when(cond, F.lit(method))
    return expr.otherwise(F.lit("#"))


def app_login_events(app_events: DataFrame, checkpoint: dt.date) -> DataFrame:
    """Distinct app login page events of sessions started after the checkpoint, classified."""
    os_ = F.lower(F.col("client_os"))
    src = app_events.where(
        (F.col("sessn_start_dt") > F.lit(checkpoint)) & in_texts("page_group", [APP + g for g, _ in PAGE_GROUP_METHODS])
    )
    rows = src.select(
        F.col("sessn_start_dt").alias("event_date"),
        "sessn_id",
        "evnt_key",
        "page_name",
        event_ts().alias("evnt_ts"),
        F.when(F.contains(os_, F.lit("ios")), F.lit("iOS")).when(F.contains(os_, F.lit("android")), F.lit("Android")).alias("os"),
        payload_field("payload", "goal").alias("goal"),
        _page_method().alias("login_method"),
        "page_group",
        "geo_cntry",
        "cust_id",
        F.lit("#").alias("region"),
        payload_field("payload", "mapv").alias("app_version"),
    ).withColumn("login_method_2", _goal_method())
    return rows.select(*EVENT_COLUMNS).distinct()


def app_sessions(events: DataFrame) -> DataFrame:
    """One row per app session and day from its classified login events (see ``app_login_events``).

    The first and the last login method come from the earliest and latest event
    that has one, found as smallest and largest ``(time, key, method)`` in the
    same aggregation as everything else; no event is sorted.  Other attributes
    are the largest value of the session-day.
    """
    method = F.when(F.col("login_method_2") != "#", F.struct("evnt_ts", "evnt_key", "login_method_2"))

    def method_of(event: Column) -> Column:
        return fill_missing(event.getField("login_method_2"))

    success = F.max(F.contains(F.lower("page_group"), F.lit("success")))
    return (
        events.groupBy("event_date", "sessn_id")
        .agg(
            method_of(F.min(method)).alias("first_login_method"),
            method_of(F.max(method)).alias("last_login_method"),
            F.when(success, F.lit("y")).otherwise(F.lit("n")).alias("login_success"),
            F.max("geo_cntry").alias("country"),
            *[F.max(c).alias(c) for c in ("cust_id", "os", "app_version")],
        )
        .withColumn("region", F.lit("#"))
        .select(*SESSION_COLUMNS)
    )


def app_login_summary(app_sessions: DataFrame, checkpoint: dt.date) -> DataFrame:
    """Starts and successes, total and distinct, and distinct customers by nine session dimensions."""
    done = is_text("login_success", "y")
    return (
        app_sessions.where(F.col("event_date") > F.lit(checkpoint))
        .groupBy(*SUMMARY_DIMS)
        .agg(
            F.count_distinct("sessn_id").cast("bigint").alias("distinct_starts"),
            F.count("sessn_id").cast("bigint").alias("starts"),
            F.count_distinct(F.when(done, F.col("sessn_id"))).cast("bigint").alias("distinct_dones"),
            F.count(F.when(done, F.col("sessn_id"))).cast("bigint").alias("dones"),
            F.count_distinct("cust_id").cast("bigint").alias("cust_count"),
        )
    )


def approx_login_customers(app_sessions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct customers with a successful app login per day and OS.

    HyperLogLog++ sketches are merged map-side, so the estimate costs a fixed
    amount of memory per group however many customers there are; ``rsd =
    0.005`` keeps small groups within a few percent.  Sessions are counted in
    an aggregation of their own: beside an exact distinct count Spark would
    keep one sketch per session.
    """
    done = app_sessions.where(is_text("login_success", "y"))
    customers = done.groupBy("event_date", "os").agg(
        F.approx_count_distinct("cust_id", rsd).cast("double").alias("customers_approx")
    )
    sessions = done.groupBy(F.col("event_date").alias("_date"), F.col("os").alias("_os")).agg(
        F.count_distinct("sessn_id").cast("bigint").alias("sessions_exact")
    )
    same_group = F.col("event_date").eqNullSafe(F.col("_date")) & F.col("os").eqNullSafe(F.col("_os"))
    return customers.join(sessions, same_group).select("event_date", "os", "customers_approx", "sessions_exact")


def app_login_events_query(spark: SparkSession, tables_dir: str, checkpoint=DEFAULT_CHECKPOINT) -> DataFrame:
    return app_login_events(read_table(spark, tables_dir, "app_events"), d(checkpoint))


def app_login_summary_query(spark: SparkSession, tables_dir: str, checkpoint=DEFAULT_CHECKPOINT) -> DataFrame:
    return app_login_summary(read_table(spark, tables_dir, "app_sessions"), d(checkpoint))


def approx_app_login_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_login_customers(read_table(spark, tables_dir, "app_sessions"))


APP_CONTROL = "app_login"


def app_login_daily(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | str | None = None,
    initial_checkpoint=DEFAULT_CHECKPOINT,
) -> DataFrame:
    """Incremental app login load after the checkpoint C; returns the summary rows for C.

    Replaces stored days after C in the event and summary tables, then moves
    the checkpoint to the latest session day loaded.  An empty control table
    loads nothing.
    """
    wh = as_warehouse(spark, warehouse, "app-login")
    wh.ensure_control_date(APP_CONTROL, d(initial_checkpoint) if initial_checkpoint else None)
    checkpoint = wh.control_date(APP_CONTROL)
    sessions = read_table(spark, tables_dir, "app_sessions")
    if checkpoint is None:
        return app_login_summary(sessions, DEFAULT_CHECKPOINT).limit(0)
    after = dt.timedelta(days=1) + checkpoint
    events = app_login_events(read_table(spark, tables_dir, "app_events"), checkpoint)
    wh.replace_days(events, "app_login_events", "event_date", since=after)
    wh.replace_days(app_login_summary(sessions, checkpoint), "app_login_summary", "event_date", since=after)
    latest = wh.read("app_login_summary").where(F.col("event_date") > F.lit(checkpoint)).agg(F.max("event_date")).first()[0]
    result = wh.read("app_login_summary").where(F.col("event_date") > F.lit(checkpoint)).select(*SUMMARY_COLUMNS)
    if latest is not None:
        wh.set_control_date(APP_CONTROL, latest)
    return result


def app_sessions_daily(
    spark: SparkSession,
    tables_dir: str,
    checkpoint=FIRST_SESSION_CHECKPOINT,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Replace the days after the checkpoint in the app session table; return their rows."""
    wh = as_warehouse(spark, warehouse, "app-sessions")
    after = d(checkpoint)
    sessions = app_sessions(app_login_events(read_table(spark, tables_dir, "app_events"), after))
    wh.replace_days(sessions, "app_sessions", "event_date", since=after + dt.timedelta(days=1))
    return wh.read("app_sessions").where(F.col("event_date") > F.lit(after)).select(*SESSION_COLUMNS)


# -- reference statements ----------------------------------------------------------
# DuckDB statements of the same results over the raw tables (default checkpoint
# 2026-03-25), written from the rules of each step; the tests compare.


def _app_events_sql(after: str = "2026-03-25") -> str:
    from loginlens.plans.common import sql_field

    groups = ", ".join(f"'{(APP + g).lower()}'" for g, _ in PAGE_GROUP_METHODS)
    page = "lower(rtrim(page_group))"
    method = " ".join(f"WHEN {page} = '{(APP + g).lower()}' THEN '{m}'" for g, m in PAGE_GROUP_METHODS if m)
    goal = f"lower(rtrim({sql_field('goal')}))"
    goal_method = " ".join(
        f"WHEN {goal} IN ({', '.join(repr(x) for x in goals)}) THEN '{m}'" for m, goals in GOAL_METHODS
    )
    return f"""
SELECT DISTINCT sessn_start_dt AS event_date, sessn_id, evnt_key, page_name,
  evnt_ts_epoch * 1000 + evnt_ts_msecs AS evnt_ts,
  CASE WHEN contains(lower(client_os), 'ios') THEN 'iOS' WHEN contains(lower(client_os), 'android') THEN 'Android'
  END AS os,
  {sql_field('goal')} AS goal, CASE {method} END AS login_method, CASE {goal_method} ELSE '#' END AS login_method_2,
  page_group, geo_cntry, cust_id, '#' AS region, {sql_field('mapv')} AS app_version
FROM app_events
WHERE sessn_start_dt > DATE '{after}' AND {page} IN ({groups})
"""


APP_LOGIN_EVENTS_SQL = _app_events_sql()
APP_LOGIN_SUMMARY_SQL = f"""
SELECT {", ".join(SUMMARY_DIMS)},
  count(DISTINCT sessn_id)::BIGINT AS distinct_starts, count(*)::BIGINT AS starts,
  count(DISTINCT sessn_id) FILTER (WHERE lower(rtrim(login_success)) = 'y')::BIGINT AS distinct_dones,
  count(*) FILTER (WHERE lower(rtrim(login_success)) = 'y')::BIGINT AS dones,
  count(DISTINCT cust_id)::BIGINT AS cust_count
FROM app_sessions WHERE event_date > DATE '2026-03-25'
GROUP BY ALL
"""
APP_LOGIN_DAILY_SQL = APP_LOGIN_SUMMARY_SQL
APP_SESSIONS_DAILY_SQL = f"""
SELECT event_date, sessn_id, max(cust_id) AS cust_id,
  coalesce(first(login_method_2 ORDER BY evnt_ts, evnt_key) FILTER (login_method_2 <> '#'), '#') AS first_login_method,
  coalesce(last(login_method_2 ORDER BY evnt_ts, evnt_key) FILTER (login_method_2 <> '#'), '#') AS last_login_method,
  CASE WHEN bool_or(contains(lower(page_group), 'success')) THEN 'y' ELSE 'n' END AS login_success,
  max(os) AS os, max(geo_cntry) AS country, '#' AS region, max(app_version) AS app_version
FROM ({_app_events_sql("2026-02-28")}) GROUP BY event_date, sessn_id
"""
