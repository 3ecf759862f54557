"""Web login queries and loads.

Each query function takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; parameters default to the daily run.  The loads write to a
``Warehouse`` and are safe to repeat: each report day is replaced whole and
a finished day is recorded only after its data is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.times import day_range
from loginlens.operators.checks import assert_unique
from loginlens.plans.common import DEFAULT_RUN_DATE, d
from loginlens.plans.web_login import (
    ALL_FLAGS,
    EVENT_COLUMNS,
    FUNNEL_PLACEHOLDERS,
    HISTORY_COLUMNS,
    KEY,
    SUMMARY_COLUMNS,
    SUMMARY_DIMS,
    WebLogin,
    dashboard,
    dropoff_top_k,
    funnel_by_channel,
    funnel_by_region,
    history_rows,
    report_day,
    stage_counts,
    stitch_summary,
    stitch_transitive,
    submit_error_reasons,
    success_trend,
)
from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse, WorkTables, default_warehouse

SUMMARY_TABLE = "login_funnel_summary"
HISTORY_TABLE = "login_summary_history"
DASHBOARD_TABLE = "login_dashboard"
LAST_SUBMIT_TABLE = "login_last_submit"
MERGED_TABLE = "login_merged_flags"
BACKFILL_JOB = "login_summary_backfill"
# Columns the backfill reports: the dimensions and the six headline funnel counts.
BACKFILL_COLUMNS = SUMMARY_DIMS + [
    "ul_called", "ul_called2", "login_shown", "login_submit", "login_success", "login_success1", "region"
]


def _pipe(spark: SparkSession, tables_dir: str, run_date) -> WebLogin:
    return WebLogin.for_run_date(spark, tables_dir, run_date)


def _one_step(spark: SparkSession, tables_dir: str, run_date) -> WebLogin:
    """The tables of a query that reads the event slice once, so writing it first would only cost time."""
    pipe = _pipe(spark, tables_dir, run_date)
    pipe.slice = pipe.events
    return pipe


def as_warehouse(spark: SparkSession, warehouse: Warehouse | str | None, name: str) -> Warehouse:
    if isinstance(warehouse, Warehouse):
        return warehouse
    return Warehouse(spark, warehouse) if warehouse else default_warehouse(spark, name)


# -- per-step queries ------------------------------------------------------------


def login_events_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One day of web login UI events with payload fields (the report day D-2)."""
    return _pipe(spark, tables_dir, run_date).events


def login_token_sessions_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Sessions the token service confirmed on the report day."""
    return _pipe(spark, tables_dir, run_date).token_sessions.select("user_session_guid")


def login_first_event_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """First login-page event of each session."""
    return _one_step(spark, tables_dir, run_date).first_events.select(*EVENT_COLUMNS)


def login_last_event_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Last login-page event of each session with five ``'0'`` placeholders."""
    return _one_step(spark, tables_dir, run_date).last_events.select(*EVENT_COLUMNS, *FUNNEL_PLACEHOLDERS)


def login_session_flags_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per-session attributes, step flags and stages before confirmation."""
    return _one_step(spark, tables_dir, run_date).flags


def login_last_submit_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each session's latest credential submit or status event."""
    return _one_step(spark, tables_dir, run_date).last_submit.select(*EVENT_COLUMNS)


def login_confirm_success_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Submitted sessions marked successful when the token service confirmed them."""
    return _one_step(spark, tables_dir, run_date).confirmed.select("user_session_guid", "login_submit", "login_success_sts")


def login_last_event_flags_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Last login-page event of each session with the session's funnel flags."""
    return _pipe(spark, tables_dir, run_date).last_flags.select(*EVENT_COLUMNS, *FUNNEL_PLACEHOLDERS)


def login_stitch_sessions_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Phantom session to real session links."""
    return _pipe(spark, tables_dir, run_date).links.select("bogus_sessn_id", "actual_sessn_id", "actual_ts")


def login_mark_duplicates_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Phantom mark and recorded real session of every session."""
    return _pipe(spark, tables_dir, run_date).marked.select("user_session_guid", "is_deduped_y_n2", "deduped_sessn_id2")


def login_merged_flags_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The 31 flags merged per recorded real session id."""
    return _pipe(spark, tables_dir, run_date).merged.select("deduped_sessn_id2", *ALL_FLAGS)


def login_label_success_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Success stage and reason of confirmed, non-phantom sessions."""
    return _pipe(spark, tables_dir, run_date).labelled.select(
        "user_session_guid", "flow_stage", "last_error_trsntn_state", "flow_stage_ul", "last_error_trsntn_state_ul"
    )


def login_dropoff_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Furthest stage and most specific drop-off reason of every session."""
    return _pipe(spark, tables_dir, run_date).sessions.select(
        "user_session_guid",
        "state_name",
        "transition_name",
        "int_error_code",
        "flow_stage",
        "last_error_trsntn_state",
        "flow_stage_ul",
        "last_error_trsntn_state_ul",
    )


def login_submit_error_reasons(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Drop-off reason of every session with the error of its last credential submit taking precedence."""
    pipe = _pipe(spark, tables_dir, run_date)
    return submit_error_reasons(pipe.sessions, pipe.last_submit)


def login_funnel_summary_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Funnel sums of non-phantom sessions by 20 dimensions."""
    return _pipe(spark, tables_dir, run_date).summary


def login_dashboard_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Dashboard rows of the report day: folded dimensions and six sums."""
    return _pipe(spark, tables_dir, run_date).dashboard


def login_funnel_daily_channel(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Sessions that called, saw, submitted and passed login, per day and channel."""
    return funnel_by_channel(_one_step(spark, tables_dir, run_date).flags)


def login_funnel_by_region(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Funnel totals by day, region and channel."""
    return funnel_by_region(_pipe(spark, tables_dir, run_date).summary, read_table(spark, tables_dir, "countries"))


def login_stage_counts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Non-phantom sessions by day, channel and furthest stage."""
    return stage_counts(_pipe(spark, tables_dir, run_date).sessions)


def dropoff_reason_top_k(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, k: int = 10) -> DataFrame:
    """Top ``k`` drop-off reasons of unsuccessful sessions per day and channel."""
    return dropoff_top_k(_pipe(spark, tables_dir, run_date).sessions, k)


def stitch_summary_daily(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Phantom sessions found, eligible and linked per day and channel."""
    pipe = _pipe(spark, tables_dir, run_date)
    return stitch_summary(pipe.last_flags, pipe.links)


def login_stitch_transitive_query(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Final real session of every phantom, following chains of links."""
    return stitch_transitive(_pipe(spark, tables_dir, run_date).links).select("bogus_sessn_id", "final_sessn_id", "hops")


# -- loads --------------------------------------------------------------------------


def load_report_days(pipe: WebLogin, wh: Warehouse, days: list[dt.date]) -> None:
    """Build the funnel for ``days`` and replace those days in the job's tables.

    The event slice and the session tables that several steps read are work
    tables of this run.  Stored are each session's last submit event, the flags
    merged per real session, the funnel summary, its history and the dashboard.
    """
    with WorkTables(wh, f"login-{days[0]}-{days[-1]}") as work:
        pipe.slice = work.write(pipe.events, "events")
        pipe.confirmed = work.write(pipe.confirmed, "confirmed_sessions")
        pipe.marked = work.write(pipe.marked, "marked_sessions")
        pipe.sessions = work.write(pipe.sessions, "sessions")
        assert_unique(pipe.sessions, KEY, "login session table")
        wh.replace_days(pipe.last_submit, LAST_SUBMIT_TABLE, "evnt_dt", days)
        wh.replace_days(pipe.merged, MERGED_TABLE, "evnt_dt", days)
        wh.replace_days(pipe.summary, SUMMARY_TABLE, "evnt_dt", days)
        summary = _stored_days(wh, SUMMARY_TABLE, days)
        wh.replace_days(history_rows(summary), HISTORY_TABLE, "evnt_dt", days)
        history = _stored_days(wh, HISTORY_TABLE, days)
        wh.replace_days(dashboard(history), DASHBOARD_TABLE, "evnt_dt", days)


def _stored_days(wh: Warehouse, table: str, days: list[dt.date]) -> DataFrame:
    return wh.read(table).where(F.col("evnt_dt").isin(days))


def login_dashboard_daily(
    spark: SparkSession,
    tables_dir: str,
    run_date=DEFAULT_RUN_DATE,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Daily web login load for report day D-2.

    Replaces the day in the five tables of ``load_report_days`` and returns the
    day's funnel summary rows.
    """
    wh = as_warehouse(spark, warehouse, "login")
    day = report_day(run_date)
    load_report_days(WebLogin(spark, tables_dir, day, day), wh, [day])
    return _stored_days(wh, SUMMARY_TABLE, [day]).select(*SUMMARY_COLUMNS)


def contiguous_batches(days: list[dt.date], size: int) -> list[list[dt.date]]:
    batches: list[list[dt.date]] = []
    for day in sorted(days):
        last = batches[-1] if batches else None
        if last and len(last) < size and (day - last[-1]).days == 1:
            last.append(day)
        else:
            batches.append([day])
    return batches


def login_dashboard_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_day="2026-03-01",
    last_day="2026-03-29",
    warehouse: Warehouse | str | None = None,
    batch_days: int = 7,
) -> DataFrame:
    """Rebuild the summary history for report days ``first_day..last_day``.

    Days already recorded as done are skipped, so a stopped backfill resumes
    at the first missing day.  Up to ``batch_days`` consecutive days are
    computed as one set (the tables are keyed by day and session), which gives
    the same rows as one daily run per day.
    """
    wh = as_warehouse(spark, warehouse, "login-backfill")
    days = day_range(d(first_day), d(last_day))
    done = wh.done_days(BACKFILL_JOB)
    for batch in contiguous_batches([x for x in days if x not in done], batch_days):
        load_report_days(WebLogin(spark, tables_dir, batch[0], batch[-1]), wh, batch)
        wh.mark_done(BACKFILL_JOB, batch)
    stored = wh.read(HISTORY_TABLE)
    if stored is None:
        return WebLogin(spark, tables_dir, days[0]).history.select(*BACKFILL_COLUMNS).limit(0)
    return stored.where(F.col("evnt_dt").between(F.lit(days[0]), F.lit(days[-1]))).select(*BACKFILL_COLUMNS)


def login_summary_history(
    spark: SparkSession,
    tables_dir: str,
    run_date=DEFAULT_RUN_DATE,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Load the day's summary into the history table; return the history rows of that day."""
    wh = as_warehouse(spark, warehouse, "login-history")
    day = report_day(run_date)
    pipe = WebLogin(spark, tables_dir, day, day)
    wh.replace_days(pipe.history, HISTORY_TABLE, "evnt_dt", [day])
    return _stored_days(wh, HISTORY_TABLE, [day]).select(*HISTORY_COLUMNS)


def login_success_trend(spark: SparkSession, tables_dir: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Success rate per day and channel against the seven days before, over the whole summary history."""
    return success_trend(login_dashboard_backfill(spark, tables_dir, warehouse=warehouse))
