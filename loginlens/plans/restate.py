"""Reload the days of the web login history that late events made stale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.times import day_range
from loginlens.plans.common import FAMILY_LOGIN_UI, FAMILY_TOKEN_SERVICE, d
from loginlens.plans.quality import is_late
from loginlens.plans.web_login import WebLogin
from loginlens.plans.web_login_jobs import HISTORY_TABLE, as_warehouse, contiguous_batches
from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse, WorkTables

FIRST_FIGURES_TABLE = "login_history_first_figures"
CHANGES_TABLE = "login_history_changes"
REPORT_SCHEMA = (
    "evnt_dt date, late_events bigint, shown_before bigint, shown_after bigint, success_before bigint, success_after bigint"
)


def late_counts(auth_events: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
    """Distinct late events per day, of the families that the login history is built from."""
    rows = auth_events.where(
        F.col("evnt_dt").between(F.lit(days[0]), F.lit(days[-1]))
        & F.col("biz_evnt_key").isin(FAMILY_LOGIN_UI, FAMILY_TOKEN_SERVICE)
        & is_late(auth_events)
    )
    return {r.evnt_dt: r.n for r in rows.groupBy("evnt_dt").agg(F.count_distinct("evnt_key").alias("n")).collect()}


def _load_days(login: WebLogin, wh: Warehouse, days: list[dt.date]) -> None:
    with WorkTables(wh, f"history-{days[0]}-{days[-1]}") as work:
        login.slice = work.write(login.events, "events")
        wh.replace_days(login.history, HISTORY_TABLE, "evnt_dt", days)


def _figures(wh: Warehouse, days: list[dt.date]) -> dict[dt.date, tuple[int, int]]:
    """Logins shown and passed per day, as the history has them now."""
    stored = wh.read(HISTORY_TABLE).where(F.col("evnt_dt").isin(days))
    sums = stored.groupBy("evnt_dt").agg(F.sum("login_shown").alias("shown"), F.sum("login_success").alias("success"))
    found = {r.evnt_dt: (r.shown or 0, r.success or 0) for r in sums.collect()}
    return {day: found.get(day, (0, 0)) for day in days}


def _by_day(table: DataFrame | None) -> dict[dt.date, tuple]:
    """A stored table with one row per day, by its day."""
    return {} if table is None else {r.evnt_dt: r for r in table.collect()}


def login_history_restate(
    spark: SparkSession,
    tables_dir: str,
    first_day="2026-03-01",
    last_day="2026-03-29",
    warehouse: Warehouse | str | None = None,
    batch_days: int = 7,
) -> DataFrame:
    """Reload the stale days of the login history; report each one's figures before and after.

    A day is stale when events of it landed after its scheduled load.  Days
    that the history lacks are first loaded from the rows that had landed by
    then.  A stale day's figures are recorded once, before its first reload, so
    a restart or a later run reports the same.  A day is reloaded again only if
    more late events came since; other days are never rewritten.
    """
    wh = as_warehouse(spark, warehouse, "login-restate")
    days = day_range(d(first_day), d(last_day))
    auth_events = read_table(spark, tables_dir, "auth_events")

    stored = set(wh.stored_days(HISTORY_TABLE, "evnt_dt"))
    for batch in contiguous_batches([day for day in days if day not in stored], batch_days):
        in_time = auth_events.where(~is_late(auth_events))
        _load_days(WebLogin(spark, tables_dir, batch[0], batch[-1], in_time), wh, batch)

    late = late_counts(auth_events, days)
    reported = _by_day(wh.read(CHANGES_TABLE))
    stale = [day for day, n in late.items() if day not in reported or reported[day].late_events != n]
    for batch in contiguous_batches(stale, batch_days):
        first = _by_day(wh.read(FIRST_FIGURES_TABLE))
        new = [(day, *figures) for day, figures in _figures(wh, batch).items() if day not in first]
        if new:
            rows = spark.createDataFrame(new, "evnt_dt date, shown bigint, success bigint")
            wh.replace_days(rows, FIRST_FIGURES_TABLE, "evnt_dt", [row[0] for row in new])
            first = _by_day(wh.read(FIRST_FIGURES_TABLE))
        _load_days(WebLogin(spark, tables_dir, batch[0], batch[-1], auth_events), wh, batch)
        changes = [
            (day, late[day], first[day].shown, shown, first[day].success, success)
            for day, (shown, success) in _figures(wh, batch).items()
        ]
        wh.replace_days(spark.createDataFrame(changes, REPORT_SCHEMA), CHANGES_TABLE, "evnt_dt", batch)

    changes = wh.read(CHANGES_TABLE)
    if changes is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return changes.where(F.col("evnt_dt").isin(list(late))).select(*[field.split()[0] for field in REPORT_SCHEMA.split(", ")])
