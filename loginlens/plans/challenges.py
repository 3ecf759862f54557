"""Authentication challenges: challenge events and the per-global-session challenge funnel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.payload import payload_field
from loginlens.functions.text import is_text, norm
from loginlens.functions.times import day_offset
from loginlens.operators.flags import step_flags
from loginlens.plans.common import DEFAULT_CHECKPOINT, FAMILY_CHALLENGES, d
from loginlens.plans.web_login_jobs import as_warehouse
from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse

LOOKBACK_DAYS = 7
PEEKED_LIST = "peeked"
# Payload fields of a challenge event: output column -> payload key.
CHALLENGE_FIELDS = {
    "traffic_source": "traffic_source",
    "channel": "channel",
    "client_os": "client_os",
    "device_type": "device_type",
    "device_name": "device_name",
    "browser_type": "browser_type",
    "browser_version": "browser_version",
    "authchpt": "authchpt",
    "authflowcxt": "authflowcxt",
    "authchlng": "authchlng",
    "authchsn": "authchsn",
    "authflow": "authflow",
    "active_challenge_status": "active_challenge_status",
    "ivrcode": "ivrcode",
    "smscode": "smscode",
    "twowaysmscode": "2waysmscode",
    "addphn": "addphn",
    "pushnotificationdisabled": "pushNotificationDisabled",
}
EVENT_COLUMNS = [
    "evnt_dt", "evnt_key", "evnt_ts_epoch", "cust_id", "geo_cntry", "user_guid", "user_session_guid",
    "cal_correlation_id", "gsid", "context_id", "component", "sub_comp", *CHALLENGE_FIELDS,
]
# Challenge methods: (column prefix, name in the offered and chosen lists).
METHODS = [
    ("sms", "sms"), ("ivr", "ivr"), ("email", "email"), ("card", "card"), ("sq", "securityQuestions"),
    ("identitydocument", "identityDocument"), ("sms2", "sms2"), ("pn", "pn"), ("kba", "kba"),
    ("pinlessivr", "pinLessIvr"), ("facebook", "facebook"), ("ssn", "ssn"),
]
# Methods that pass only on the overall flow result, not on the active challenge status.
FLOW_ONLY_PASS = {"sms", "ivr", "identitydocument"}
GROUP = ["evnt_dt", "gsid", "authchpt", "authflowcxt"]
FUNNEL_COLUMNS = (
    GROUP
    + ["channel", "xo", "geo_cntry", "region", "client_os", "browser_type", "peeked", "af_shown", "af_chosen", "af_pass"]
    + [f"{m}_shown" for m, _ in METHODS]
    + [f"{m}_chosen" for m, _ in METHODS]
    + [f"{m}_pass" for m, _ in METHODS]
    + ["cust_id"]
)


def challenge_events(auth_events: DataFrame, checkpoint: dt.date | None, on_or_after: dt.date | None = None) -> DataFrame:
    """Challenge events after ``checkpoint - 7`` days that carry a challenge point.

    Payload fields are cut to 100 characters and stay NULL when absent.
    """
    src = auth_events.where(
        (F.col("biz_evnt_key") == FAMILY_CHALLENGES) & is_text("sub_comp", "auth_challenges")
    )
    if checkpoint is not None:
        src = src.where(F.col("evnt_dt") > F.lit(day_offset(checkpoint, -LOOKBACK_DAYS)))
    elif on_or_after is not None:
        src = src.where(F.col("evnt_dt") >= F.lit(on_or_after))
    fields = {name: payload_field("payload", key, 100) for name, key in CHALLENGE_FIELDS.items()}
    return (
        src.select(
            "evnt_dt",
            "evnt_key",
            "evnt_ts_epoch",
            "cust_id",
            "geo_cntry",
            F.col("visitor_id").alias("user_guid"),
            F.col("sessn_id").alias("user_session_guid"),
            F.col("correlation_id").alias("cal_correlation_id"),
            payload_field("payload", "global_session_id", 100).alias("gsid"),
            "context_id",
            "component",
            "sub_comp",
            *[v.alias(k) for k, v in fields.items()],
        )
        .where(F.col("authchpt").isNotNull())
    )


def _method_steps() -> dict[str, Column]:
    offered, chosen = norm("authchlng"), norm("authchsn")
    flow_passed = norm("authflow") == "passed"
    status_passed = norm("active_challenge_status") == "passed"
    shown_any = offered.isNotNull()
    steps: dict[str, Column] = {
        "af_shown": shown_any,
        "af_chosen": shown_any & chosen.isNotNull(),
        "af_pass": shown_any & chosen.isNotNull() & flow_passed,
    }
    shown, picked, passed = {}, {}, {}
    for prefix, name in METHODS:
        low = name.lower()
        if prefix == "sms":
            is_shown = F.contains(offered, F.lit("sms|")) | F.endswith(offered, F.lit("sms"))
        else:
            is_shown = F.contains(offered, F.lit(low))
        is_chosen = is_shown & (chosen == low)
        ok = flow_passed if prefix in FLOW_ONLY_PASS else (flow_passed | status_passed)
        shown[f"{prefix}_shown"] = is_shown
        picked[f"{prefix}_chosen"] = is_chosen
        passed[f"{prefix}_pass"] = is_chosen & ok
    return {**steps, **shown, **picked, **passed}


def challenge_funnel(events: DataFrame, countries: DataFrame, session_lists: DataFrame) -> DataFrame:
    """Shown, chosen and passed per day, global session, challenge point and context.

    The region comes from the (small, broadcast) country dimension before the
    aggregation, since it is a per-event value.  The peeked flag depends only
    on the global session, so it is joined after the aggregation: the groups
    with no global session id are then a handful of rows, not a hot join key.
    All conditions of a flag must hold on one event.
    """
    dim = countries.select(F.col("cntry_code"), F.col("region").alias("_region"))
    ev = events.join(dim, events["geo_cntry"] == dim["cntry_code"], "left")
    agg = ev.groupBy(*GROUP).agg(
        F.max("channel").alias("channel"),
        F.max(F.when(F.col("context_id") != "#", 1).otherwise(0)).alias("xo"),
        F.max("geo_cntry").alias("geo_cntry"),
        F.max("_region").alias("region"),
        F.max("client_os").alias("client_os"),
        F.max("browser_type").alias("browser_type"),
        *step_flags(_method_steps()),
        F.max("cust_id").alias("cust_id"),
    )
    peeked = (
        session_lists.where((F.col("list_name") == PEEKED_LIST) & F.col("session_guid").isNotNull())
        .select(F.col("session_guid").alias("_gsid"))
        .distinct()
        .withColumn("_peeked", F.lit(1))
    )
    out = agg.join(peeked, agg["gsid"] == peeked["_gsid"], "left").withColumn(
        "peeked", F.coalesce(F.col("_peeked"), F.lit(0))
    )
    return out.select(*FUNNEL_COLUMNS)


def method_daily(funnel: DataFrame) -> DataFrame:
    """Global sessions shown, choosing and passing each method, per day and region."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(prefix).alias("method"),
                    F.col(f"{prefix}_shown").alias("shown"),
                    F.col(f"{prefix}_chosen").alias("chosen"),
                    F.col(f"{prefix}_pass").alias("passed"),
                )
                for prefix, _ in METHODS
            ]
        )
    )
    rows = funnel.select("evnt_dt", F.coalesce(F.col("region"), F.lit("#")).alias("region"), stacked.alias("m"))
    out = rows.groupBy("evnt_dt", "region", F.col("m.method").alias("method")).agg(
        F.sum("m.shown").cast("bigint").alias("shown"),
        F.sum("m.chosen").cast("bigint").alias("chosen"),
        F.sum("m.passed").cast("bigint").alias("passed"),
    )
    return out.where((F.col("shown") > 0) | (F.col("chosen") > 0) | (F.col("passed") > 0))


def challenge_events_query(spark: SparkSession, tables_dir: str, checkpoint=DEFAULT_CHECKPOINT) -> DataFrame:
    return challenge_events(read_table(spark, tables_dir, "auth_events"), d(checkpoint))


def challenge_funnel_query(spark: SparkSession, tables_dir: str, checkpoint=DEFAULT_CHECKPOINT) -> DataFrame:
    return challenge_funnel(
        challenge_events_query(spark, tables_dir, checkpoint),
        read_table(spark, tables_dir, "countries"),
        read_table(spark, tables_dir, "session_lists"),
    )


def challenge_method_daily(spark: SparkSession, tables_dir: str, checkpoint=DEFAULT_CHECKPOINT) -> DataFrame:
    return method_daily(challenge_funnel_query(spark, tables_dir, checkpoint))


CHALLENGE_CONTROL = "challenge_events"


def challenge_funnel_incremental(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | str | None = None,
    initial_checkpoint=DEFAULT_CHECKPOINT,
) -> DataFrame:
    """Incremental challenge load and funnel rebuild.

    Re-reads the week before the checkpoint so late rows are picked up,
    replaces every stored day after ``C - 7``, refreshes column statistics on
    the country join key, writes the funnel of those days and advances the
    checkpoint to the latest stored day.
    """
    wh = as_warehouse(spark, warehouse, "challenges")
    wh.ensure_control_date(CHALLENGE_CONTROL, d(initial_checkpoint) if initial_checkpoint else None)
    checkpoint = wh.control_date(CHALLENGE_CONTROL)
    if checkpoint is None:
        return challenge_funnel_query(spark, tables_dir).limit(0)
    lo = day_offset(checkpoint, -LOOKBACK_DAYS)
    new = challenge_events(read_table(spark, tables_dir, "auth_events"), checkpoint)
    wh.replace_days(new, "challenge_events", "evnt_dt", since=day_offset(lo, 1))
    days = wh.stored_days("challenge_events", "evnt_dt", day_offset(lo, 1))
    stored = wh.analyzed("challenge_events", ["geo_cntry"], "evnt_dt", days).select(*EVENT_COLUMNS)
    funnel = challenge_funnel(
        stored, read_table(spark, tables_dir, "countries"), read_table(spark, tables_dir, "session_lists")
    )
    wh.replace_days(funnel, "challenge_funnel", "evnt_dt", days, since=day_offset(lo, 1))
    if days:
        wh.set_control_date(CHALLENGE_CONTROL, max(days))
    return wh.read("challenge_funnel").where(F.col("evnt_dt") > F.lit(lo)).select(*FUNNEL_COLUMNS)


# -- reference statements ----------------------------------------------------------
# DuckDB statements of the same results over the raw tables (default checkpoint
# 2026-03-25, so days after 2026-03-18), written from the rules of each step.


def _challenge_sql(final: str, after_day: str | None = "2026-03-18") -> str:
    from loginlens.plans.common import sql_field, sql_fold

    fields = ",\n    ".join(
        f"substring({sql_field(key)}, 1, 100) AS {name}"
        for name, key in {"gsid": "global_session_id", **CHALLENGE_FIELDS}.items()
    )
    flags = {
        "af_shown": "chl IS NOT NULL",
        "af_chosen": "chl IS NOT NULL AND chs IS NOT NULL",
        "af_pass": "chl IS NOT NULL AND chs IS NOT NULL AND flw = 'passed'",
    }
    for prefix, name in METHODS:
        low = name.lower()
        shown = "(contains(chl, 'sms|') OR ends_with(chl, 'sms'))" if prefix == "sms" else f"contains(chl, '{low}')"
        ok = "flw = 'passed'" if prefix in FLOW_ONLY_PASS else "(flw = 'passed' OR acs = 'passed')"
        flags[f"{prefix}_shown"] = shown
        flags[f"{prefix}_chosen"] = f"{shown} AND chs = '{low}'"
        flags[f"{prefix}_pass"] = f"{shown} AND chs = '{low}' AND {ok}"
    flag_cols = ",\n    ".join(f"max(CASE WHEN {p} THEN 1 ELSE 0 END) AS {n}" for n, p in flags.items())
    cols = ", ".join(EVENT_COLUMNS)
    return f"""
WITH src AS (
  SELECT evnt_dt, evnt_key, evnt_ts_epoch, cust_id, geo_cntry, visitor_id AS user_guid,
    sessn_id AS user_session_guid, correlation_id AS cal_correlation_id, context_id, component, sub_comp,
    {fields}
  FROM auth_events
  WHERE {f"evnt_dt > DATE '{after_day}'" if after_day else "TRUE"} AND biz_evnt_key = 55
    AND {sql_fold('sub_comp')} = 'auth_challenges'
),
events AS (SELECT {cols} FROM src WHERE authchpt IS NOT NULL),
funnel AS (
  SELECT evnt_dt, gsid, authchpt, authflowcxt, max(channel) AS channel,
    max(CASE WHEN context_id <> '#' THEN 1 ELSE 0 END) AS xo, max(geo_cntry) AS geo_cntry, max(region) AS region,
    max(client_os) AS client_os, max(browser_type) AS browser_type,
    max(CASE WHEN gsid IN (SELECT session_guid FROM session_lists WHERE list_name = 'peeked') THEN 1 ELSE 0 END)
      AS peeked,
    {flag_cols},
    max(cust_id) AS cust_id
  FROM (SELECT e.*, c.region, {sql_fold('authchlng')} AS chl, {sql_fold('authchsn')} AS chs,
               {sql_fold('authflow')} AS flw, {sql_fold('active_challenge_status')} AS acs
        FROM events e LEFT JOIN countries c ON e.geo_cntry = c.cntry_code)
  GROUP BY evnt_dt, gsid, authchpt, authflowcxt
),
methods AS (
  {" UNION ALL ".join(
      f"SELECT evnt_dt, coalesce(region, '#') AS region, '{p}' AS method, {p}_shown AS shown,"
      f" {p}_chosen AS chosen, {p}_pass AS passed FROM funnel" for p, _ in METHODS)}
)
{final}
"""


CHALLENGE_EVENTS_SQL = _challenge_sql("SELECT * FROM events")
CHALLENGE_FUNNEL_SQL = _challenge_sql(f"SELECT {', '.join(FUNNEL_COLUMNS)} FROM funnel")
CHALLENGE_FUNNEL_INCREMENTAL_SQL = CHALLENGE_FUNNEL_SQL
CHALLENGE_METHOD_DAILY_SQL = _challenge_sql(
    "SELECT evnt_dt, region, method, sum(shown)::BIGINT AS shown, sum(chosen)::BIGINT AS chosen,"
    " sum(passed)::BIGINT AS passed FROM methods GROUP BY 1, 2, 3"
    " HAVING sum(shown) > 0 OR sum(chosen) > 0 OR sum(passed) > 0"
)
