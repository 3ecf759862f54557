"""Stay-signed-in and one-touch opt-in source events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.payload import payload_field
from loginlens.functions.times import day_offset, day_range
from loginlens.plans.common import DEFAULT_RUN_DATE, FAMILY_LOGIN_UI, d
from loginlens.plans.web_login_jobs import as_warehouse
from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse

# Opt-in payload fields: output column -> payload key (the device type is sent as device_name).
OPTIN_FIELDS = {
    "device_type": "device_name",
    "kmli_optin": "kmli_optin",
    "one_touch_interstitial_optin": "one_touch_interstitial_optin",
    "optin_source": "optin_source",
    "onboarding_experience": "onboarding_experience",
    "environment": "environment",
}
STATS_COLUMNS = ["context_id", "cal_correlation_id", "component", "optin_source", "evnt_ts_epoch"]
COLUMNS = [
    "evnt_key", "evnt_dt", "evnt_ts_epoch", "cust_id", "geo_cntry", "buyer_id", "channel", "component",
    "device_type", "failure_msg", "context_id", "cal_correlation_id", "user_guid", "kmli_optin",
    "one_touch_interstitial_optin", "optin_source", "onboarding_experience", "environment",
]


def optin_source_events(auth_events: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Login-page events of D-4..D-2 whose raw payload mentions the opt-in source anywhere.

    The cheap substring test on the raw payload runs before any field is
    parsed, and it also defines the result (the text may sit in any key or
    value).
    """
    lo, hi = day_offset(d(run_date), -4), day_offset(d(run_date), -2)
    src = auth_events.where(
        (F.col("biz_evnt_key") == FAMILY_LOGIN_UI)
        & (F.col("component") == "login_ui")
        & F.col("evnt_dt").between(F.lit(lo), F.lit(hi))
        & F.contains(F.lower(F.col("payload")), F.lit("optin_source"))
    )
    fields = {name: payload_field("payload", key, 100, "#") for name, key in OPTIN_FIELDS.items()}
    return src.select(
        "evnt_key",
        "evnt_dt",
        "evnt_ts_epoch",
        "cust_id",
        "geo_cntry",
        F.col("encr_cust_id").alias("buyer_id"),
        F.col("site_chnl").alias("channel"),
        "component",
        F.col("int_error_code").alias("failure_msg"),
        "context_id",
        F.col("correlation_id").alias("cal_correlation_id"),
        F.col("visitor_id").alias("user_guid"),
        *[v.alias(k) for k, v in fields.items()],
    ).select(*COLUMNS)


def optin_source_daily(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Write the three days of opt-in events and collect column statistics on the key columns."""
    wh = as_warehouse(spark, warehouse, "optin")
    days = day_range(day_offset(d(run_date), -4), day_offset(d(run_date), -2))
    wh.replace_days(optin_source_events(read_table(spark, tables_dir, "auth_events"), run_date), "optin_events", "evnt_dt", days)
    loaded = [day for day in wh.stored_days("optin_events", "evnt_dt") if day in days]
    return wh.analyzed("optin_events", STATS_COLUMNS, "evnt_dt", loaded).select(*COLUMNS)


# -- reference statement -------------------------------------------------------------
# DuckDB statement of the same rows over the raw tables (default run date
# 2026-03-30, so days 2026-03-26..2026-03-28); the tests compare.

OPTIN_SOURCE_DAILY_SQL = """
SELECT evnt_key, evnt_dt, evnt_ts_epoch, cust_id, geo_cntry, encr_cust_id AS buyer_id, site_chnl AS channel,
  component,
  coalesce(substring(regexp_extract_all(payload, '(?:^|&)device_name=([^&]*)', 1)[1], 1, 100), '#') AS device_type,
  int_error_code AS failure_msg, context_id, correlation_id AS cal_correlation_id, visitor_id AS user_guid,
  coalesce(substring(regexp_extract_all(payload, '(?:^|&)kmli_optin=([^&]*)', 1)[1], 1, 100), '#') AS kmli_optin,
  coalesce(substring(regexp_extract_all(payload, '(?:^|&)one_touch_interstitial_optin=([^&]*)', 1)[1], 1, 100), '#')
    AS one_touch_interstitial_optin,
  coalesce(substring(regexp_extract_all(payload, '(?:^|&)optin_source=([^&]*)', 1)[1], 1, 100), '#') AS optin_source,
  coalesce(substring(regexp_extract_all(payload, '(?:^|&)onboarding_experience=([^&]*)', 1)[1], 1, 100), '#')
    AS onboarding_experience,
  coalesce(substring(regexp_extract_all(payload, '(?:^|&)environment=([^&]*)', 1)[1], 1, 100), '#') AS environment
FROM auth_events
WHERE biz_evnt_key = 37 AND component = 'login_ui' AND evnt_dt BETWEEN DATE '2026-03-26' AND DATE '2026-03-28'
  AND contains(lower(payload), 'optin_source')
"""
