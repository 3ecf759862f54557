"""How users move through web login: the routes of sessions, and when they reach each page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginlens.functions.text import norm
from loginlens.plans.common import DEFAULT_RUN_DATE, d
from loginlens.plans.web_login import KEY, WebLogin, fold_steps, step_predicates

PAGES = ["email_page", "hybrid_page", "pwd_page", "login_pg", "hybrid_pwd_page"]
SLICE_MS = 600_000


def _without_repeats(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Drop each step that equals the one right before it under the same keys."""
    order = Window.partitionBy(*keys).orderBy("evnt_ts", "evnt_key")
    return steps.withColumn("_before", F.lag("step").over(order)).where(~F.col("step").eqNullSafe(F.col("_before"))).drop("_before")


def session_paths(events: DataFrame) -> DataFrame:
    """One row per day and session: its steps in order, joined by ``' > '``.

    An event's step is its transition, else its state, else its process state.
    Steps that repeat directly become one; so do copies of an event, which
    stand side by side.  Repeats are first dropped within ten minutes of a
    session, so a session with very many events is spread over many tasks.
    """
    missing = F.lit("#")
    step = F.coalesce(
        F.nullif(norm("transition_name"), missing), F.nullif(norm("state_name"), missing), norm("ul_process_state")
    )
    steps = events.select(*KEY, "evnt_ts", "evnt_key", step.alias("step"))
    steps = steps.withColumn("_slice", F.floor(F.col("evnt_ts") / SLICE_MS))
    steps = _without_repeats(_without_repeats(steps, [*KEY, "_slice"]), KEY)
    in_order = F.array_sort(F.collect_list(F.struct("evnt_ts", "evnt_key", "step")))
    return steps.groupBy(*KEY).agg(F.array_join(in_order["step"], " > ").alias("path"))


def path_counts(paths: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Sessions per day and path, and how many of them the token service confirmed."""
    marks = confirmed.select(*KEY, F.lit(1).alias("_confirmed"))
    return (
        paths.join(marks, KEY, "left")
        .groupBy("evnt_dt", "path")
        .agg(F.count("*").alias("sessions"), F.count("_confirmed").alias("confirmed"))
    )


def login_paths(spark: SparkSession, tables_dir: str, first_day="2026-03-01", last_day="2026-03-29") -> DataFrame:
    """The routes that web login sessions take, per report day."""
    login = WebLogin(spark, tables_dir, d(first_day), d(last_day))
    return path_counts(session_paths(login.events), login.token_sessions)


def page_times(events: DataFrame) -> DataFrame:
    """Per session and login page: when it was first shown, submitted and passed.

    The tests are those of the session flags.  All pages are aggregated in one
    pass and then turned into rows; pages without any such event have none.
    """
    tests = step_predicates()
    stages = {"rendered": "rendered_ts", "submit": "submit_ts", "success": "success_ts"}
    first = fold_steps(events).groupBy(*KEY).agg(*[
        F.struct(
            F.lit(page).alias("page"),
            *[F.min(F.when(tests[f"{page}_{stage}_y_n"], F.col("evnt_ts"))).alias(name) for stage, name in stages.items()],
        ).alias(page)
        for page in PAGES
    ])
    rows = first.select("user_session_guid", F.inline(F.array(*PAGES)))
    return rows.where(F.coalesce(*stages.values()).isNotNull())


def login_page_times(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """When each web login session of the report day saw, submitted and passed each login page."""
    return page_times(WebLogin.for_run_date(spark, tables_dir, run_date).events)
