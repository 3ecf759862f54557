"""Push login: opted-in push session flags and push app page events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.payload import payload_field
from loginlens.functions.text import contains_text, norm
from loginlens.functions.times import day_offset
from loginlens.operators.flags import step_flags, sums
from loginlens.plans.common import DEFAULT_CHECKPOINT, FAMILY_LOGIN_UI, d, lower_all
from loginlens.plans.web_login_jobs import as_warehouse
from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse

PUSH_EXPERIMENT = "5401"
PUSH_FLAGS = [
    "push_expr", "auto_start", "button_start", "more_option_start", "sts_start", "sts_fail", "rcs_start",
    "rcs_success", "rcs_fail", "notification_render", "switch_pwd", "resend", "not_you", "notification_accepted",
    "notification_denied", "notification_service_error", "notification_expired", "push_success", "pwd_success",
]
SESSION_COLUMNS = [
    "evnt_dt", "user_session_guid", *PUSH_FLAGS, "login_status", "device_type", "is_tpd_optin", "buyer_id",
    "docid_min", "docid_max",
]
# Page names of push approval, notification receipt and account-takeover success pages.
PUSH_PAGE_PARTS = ["app:tpd:", "app:push:notificationreceipt", "app:ato::success"]
PUSH_PAGE_PREFIX = "mobile:app:push::tpd"
APP_EVENT_COLUMNS = [
    "sessn_start_dt", "page_name", "page_grp_name", "sessn_id", "cust_id", "client_os", "page_grp_lnk_name", "webdocid",
]


def _push_steps() -> dict[str, Column]:
    st, tr = norm("state_name"), norm("transition_name")

    def step(state: str, transition: str) -> Column:
        return (st == state) & (tr == transition.lower())

    def clean(c: str) -> Column:
        return norm(c).isNull() | (norm(c) == "#")

    return {
        "push_expr": F.contains(F.col("_exp"), F.lit(PUSH_EXPERIMENT)),
        "auto_start": step("begin_tpd", "process_tpd_autosend"),
        "button_start": step("begin_tpd", "process_tpd_tpdButton"),
        "more_option_start": step("begin_tpd", "process_tpd_moreOptions"),
        "sts_start": step("begin_sts_tpd", "prepare_sts_tpd"),
        "sts_fail": step("begin_sts_tpd", "process_tpd_notification_failed"),
        "rcs_start": step("begin_tpd_rcs_call", "prepare_rcs_response"),
        "rcs_success": step("begin_tpd_rcs_call", "process_rcs_response"),
        "rcs_fail": step("begin_tpd_rcs_call", "process_tpd_notification_failed"),
        "notification_render": step("begin_tpd", "prepare_verification"),
        "switch_pwd": step("begin_tpd", "process_use_pwd") | (st == "begin_use_pwd"),
        "resend": step("begin_tpd", "process_resend"),
        "not_you": step("begin_tpd", "process_not_you"),
        "notification_accepted": step("end_tpd_notification", "process_tpd_notification_accepted"),
        "notification_denied": step("end_tpd_notification", "process_end_tpd_denied"),
        "notification_service_error": step("end_tpd_notification", "process_end_tpd_service_error"),
        "notification_expired": step("end_tpd_notification", "expired_tpd_no_action"),
        "push_success": step("complete_tpd_login", "tpd_login_success"),
        "pwd_success": st.isin(lower_all("begin_pwd", "begin_phone_pwd", "begin_hybrid_pwd"))
        & tr.isin(
            lower_all(
                "process_pwd", "process_pwd_ot", "process_phone_pwd", "process_phone_pwd_ot", "process_hybrid_pwd",
                "process_hybrid_pwd_ot",
            )
        )
        & clean("int_error_code")
        & clean("_login_error"),
    }


def push_login_sessions(auth_events: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Per opted-in session-day: 19 push login flags, attributes and document id range.

    A session-day is kept when its largest ``is_tpd`` value (binary order) is
    ``'Y'``.  Without a day range the whole log is summarised.
    """
    src = auth_events.where((F.col("biz_evnt_key") == FAMILY_LOGIN_UI) & (F.col("component") == "login_ui"))
    if first_day is not None:
        src = src.where(F.col("evnt_dt").between(F.lit(first_day), F.lit(last_day or first_day)))
    ev = src.select(
        "evnt_dt",
        F.col("sessn_id").alias("user_session_guid"),
        "state_name",
        "transition_name",
        "int_error_code",
        payload_field("payload", "experimentation_experience").alias("_exp"),
        payload_field("payload", "login_error").alias("_login_error"),
        payload_field("payload", "login_status").alias("_login_status"),
        payload_field("payload", "device_type").alias("_device_type"),
        payload_field("payload", "is_tpd").alias("_is_tpd"),
        payload_field("payload", "buyer_id").alias("_buyer_id"),
        payload_field("payload", "docid").alias("_docid"),
    )
    agg = ev.groupBy("evnt_dt", "user_session_guid").agg(
        *step_flags(_push_steps()),
        F.max("_login_status").alias("login_status"),
        F.max("_device_type").alias("device_type"),
        F.max("_is_tpd").alias("is_tpd_optin"),
        F.max("_buyer_id").alias("buyer_id"),
        F.min("_docid").alias("docid_min"),
        F.max("_docid").alias("docid_max"),
    )
    return agg.where(F.col("is_tpd_optin") == "Y").select(*SESSION_COLUMNS)


def push_app_events(app_events: DataFrame, checkpoint: dt.date) -> DataFrame:
    """App page events of push pages on the day after the checkpoint."""
    page = F.lower(F.col("page_name"))
    match = F.startswith(page, F.lit(PUSH_PAGE_PREFIX))
    for part in PUSH_PAGE_PARTS:
        match = match | F.contains(page, F.lit(part))
    return app_events.where((F.col("evnt_dt") == F.lit(day_offset(checkpoint, 1))) & match).select(
        "sessn_start_dt",
        "page_name",
        F.col("page_group").alias("page_grp_name"),
        "sessn_id",
        "cust_id",
        "client_os",
        "page_grp_lnk_name",
        payload_field("payload", "webdocid", 500, "#").alias("webdocid"),
    )


def push_login_funnel(sessions: DataFrame) -> DataFrame:
    """Opted-in sessions, start routes, outcomes and successes per day and device type."""
    cols = [
        "push_expr", "auto_start", "button_start", "more_option_start", "notification_render",
        "notification_accepted", "notification_denied", "notification_expired", "switch_pwd", "push_success",
        "pwd_success",
    ]
    return sessions.groupBy("evnt_dt", "device_type").agg(F.count(F.lit(1)).cast("bigint").alias("sessions"), *sums(cols))


def push_login_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return push_login_sessions(read_table(spark, tables_dir, "auth_events"))


def push_app_events_query(spark: SparkSession, tables_dir: str, checkpoint=DEFAULT_CHECKPOINT) -> DataFrame:
    return push_app_events(read_table(spark, tables_dir, "app_events"), d(checkpoint))


def push_login_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return push_login_funnel(push_login_sessions_query(spark, tables_dir))


PUSH_CONTROL = "push_login"


def push_login_daily(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | str | None = None,
    initial_checkpoint=DEFAULT_CHECKPOINT,
) -> DataFrame:
    """Daily push load for day C+1: push app events and push sessions, then advance C.

    An empty control table loads nothing and returns no rows.
    """
    wh = as_warehouse(spark, warehouse, "push")
    wh.ensure_control_date(PUSH_CONTROL, d(initial_checkpoint) if initial_checkpoint else None)
    checkpoint = wh.control_date(PUSH_CONTROL)
    auth = read_table(spark, tables_dir, "auth_events")
    if checkpoint is None:
        return push_login_sessions(auth).limit(0)
    day = day_offset(checkpoint, 1)
    wh.replace_days(
        push_app_events(read_table(spark, tables_dir, "app_events"), checkpoint).withColumn("evnt_dt", F.lit(day)),
        "push_app_events",
        "evnt_dt",
        [day],
    )
    wh.replace_days(push_login_sessions(auth, day, day), "push_login_sessions", "evnt_dt", [day])
    wh.set_control_date(PUSH_CONTROL, day)
    return wh.read("push_login_sessions").where(F.col("evnt_dt") == F.lit(day)).select(*SESSION_COLUMNS)


# -- reference statements ----------------------------------------------------------
# DuckDB statements of the same results over the raw tables (default parameters),
# written from the rules of each step; the tests compare.


def _push_sessions_sql(where: str = "TRUE") -> str:
    from loginlens.plans.common import sql_field, sql_fold

    def step(state: str, transitions: str) -> str:
        return f"st = '{state}' AND tr IN ({transitions.lower()})"

    flags = {
        "push_expr": "contains(ex, '5401')",
        "auto_start": step("begin_tpd", "'process_tpd_autosend'"),
        "button_start": step("begin_tpd", "'process_tpd_tpdButton'"),
        "more_option_start": step("begin_tpd", "'process_tpd_moreOptions'"),
        "sts_start": step("begin_sts_tpd", "'prepare_sts_tpd'"),
        "sts_fail": step("begin_sts_tpd", "'process_tpd_notification_failed'"),
        "rcs_start": step("begin_tpd_rcs_call", "'prepare_rcs_response'"),
        "rcs_success": step("begin_tpd_rcs_call", "'process_rcs_response'"),
        "rcs_fail": step("begin_tpd_rcs_call", "'process_tpd_notification_failed'"),
        "notification_render": step("begin_tpd", "'prepare_verification'"),
        "switch_pwd": f"({step('begin_tpd', repr('process_use_pwd'))}) OR st = 'begin_use_pwd'",
        "resend": step("begin_tpd", "'process_resend'"),
        "not_you": step("begin_tpd", "'process_not_you'"),
        "notification_accepted": step("end_tpd_notification", "'process_tpd_notification_accepted'"),
        "notification_denied": step("end_tpd_notification", "'process_end_tpd_denied'"),
        "notification_service_error": step("end_tpd_notification", "'process_end_tpd_service_error'"),
        "notification_expired": step("end_tpd_notification", "'expired_tpd_no_action'"),
        "push_success": step("complete_tpd_login", "'tpd_login_success'"),
        "pwd_success": "st IN ('begin_pwd', 'begin_phone_pwd', 'begin_hybrid_pwd') AND tr IN ('process_pwd',"
        " 'process_pwd_ot', 'process_phone_pwd', 'process_phone_pwd_ot', 'process_hybrid_pwd', 'process_hybrid_pwd_ot')"
        f" AND coalesce({sql_fold('int_error_code')}, '#') = '#' AND coalesce({sql_fold('le')}, '#') = '#'",
    }
    cols = ", ".join(f"max(CASE WHEN {p} THEN 1 ELSE 0 END) AS {n}" for n, p in flags.items())
    fields = ", ".join(
        f"{sql_field(k)} AS {a}"
        for k, a in [
            ("experimentation_experience", "ex"), ("login_error", "le"), ("login_status", "ls"),
            ("device_type", "dv"), ("is_tpd", "tpd"), ("buyer_id", "buyer"), ("docid", "doc"),
        ]
    )
    return f"""
SELECT evnt_dt, user_session_guid, {cols}, max(ls) AS login_status, max(dv) AS device_type,
  max(tpd) AS is_tpd_optin, max(buyer) AS buyer_id, min(doc) AS docid_min, max(doc) AS docid_max
FROM (SELECT evnt_dt, sessn_id AS user_session_guid, int_error_code, {sql_fold('state_name')} AS st,
             {sql_fold('transition_name')} AS tr, {fields}
      FROM auth_events WHERE biz_evnt_key = 37 AND component = 'login_ui' AND {where})
GROUP BY evnt_dt, user_session_guid
HAVING max(tpd) = 'Y'
"""


PUSH_LOGIN_SESSIONS_SQL = _push_sessions_sql()
PUSH_LOGIN_DAILY_SQL = _push_sessions_sql("evnt_dt = DATE '2026-03-26'")
PUSH_LOGIN_FUNNEL_DAILY_SQL = f"""
SELECT evnt_dt, device_type, count(*)::BIGINT AS sessions,
  {", ".join(f"sum({c})::BIGINT AS {c}" for c in [
      "push_expr", "auto_start", "button_start", "more_option_start", "notification_render",
      "notification_accepted", "notification_denied", "notification_expired", "switch_pwd", "push_success",
      "pwd_success"])}
FROM ({PUSH_LOGIN_SESSIONS_SQL}) GROUP BY evnt_dt, device_type
"""
PUSH_APP_EVENTS_SQL = """
SELECT sessn_start_dt, page_name, page_group AS page_grp_name, sessn_id, cust_id, client_os, page_grp_lnk_name,
  coalesce(substring(regexp_extract_all(payload, '(?:^|&)webdocid=([^&]*)', 1)[1], 1, 500), '#') AS webdocid
FROM app_events
WHERE evnt_dt = DATE '2026-03-26'
  AND (contains(lower(page_name), 'app:tpd:') OR contains(lower(page_name), 'app:push:notificationreceipt')
       OR contains(lower(page_name), 'app:ato::success') OR starts_with(lower(page_name), 'mobile:app:push::tpd'))
"""
