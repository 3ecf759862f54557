"""Hybrid login experiment: one row per exposed checkout token with its login page funnel.

The report joins, per token of the report day, the experiment start row
(test group, cookie state, conversion counts) with the token's own login
page flags, its latest token-service status, its last feed and whether a
customer is known for it.  Every lookup is first reduced to one row per
token (or token-day), so the report has exactly one row per start row and a
repeated token on a lookup side cannot multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.text import is_text, norm
from loginlens.functions.times import day_offset
from loginlens.operators.flags import flag, step_flags
from loginlens.operators.ranking import first_per_key
from loginlens.plans.checkout import status_events, token_status_incremental
from loginlens.plans.common import DEFAULT_REPORT_DATE, FAMILY_LOGIN_UI, d
from loginlens.plans.web_login import LOGIN_COMPONENTS, event_columns, fold_steps, step_predicates
from loginlens.plans.web_login_jobs import as_warehouse
from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse

# Values that decide the report's flags: a successful token-service login status,
# the token-service event name of a phone-password login, the feed name that marks
# a sign-up, and the experience whose tokens are never counted as subsequent.
STS_SUCCESS_STATUS = "0"
PHONE_LOGIN_EVENT = "LOGIN_ENDPOINT_PASSWORD_Phone"
SIGNUP_FEED = "onboarding_ui"
UNCOOKIED_EXPERIENCE = "Hybrid-Uncookied"
CHECKOUT_TOKEN_PREFIX = "CT-"

TOKEN_KEY = ["evnt_dt", "context_id"]
# Report flag -> page step flag it copies.
PAGE_FLAGS = {
    "email_shown": "email_page_rendered_y_n",
    "email_submit": "email_page_submit_y_n",
    "email_success": "email_page_success_y_n",
    "pwd_shown": "pwd_page_rendered_y_n",
    "pwd_submit": "pwd_page_submit_y_n",
    "pwd_success": "pwd_page_success_y_n",
    "hybrid_shown": "hybrid_page_rendered_y_n",
    "hybrid_submit": "hybrid_page_submit_y_n",
    "hybrid_success": "hybrid_page_success_y_n",
    "hybrid_pwd_shown": "hybrid_pwd_page_rendered_y_n",
    "hybrid_pwd_submit": "hybrid_pwd_page_submit_y_n",
    "hybrid_pwd_success": "hybrid_pwd_page_success_y_n",
    "hybrid_pwd_change": "hybrid_pwd_page_change_y_n",
}
# Which public credential (email or phone) was typed at each step, and the last one typed.
CREDENTIAL_COLUMNS = [
    "hybrid_email_submit_pub_cred", "hybrid_pwd_render_pub_cred", "hybrid_pwd_submit_pub_cred",
    "regular_email_submit_pub_cred", "regular_pwd_render_pub_cred", "regular_pwd_submit_pub_cred", "last_pub_cred",
]
START_COLUMNS = [
    "evnt_dt", "context_id", "user_session_guid", "pxp_test_group", "is_cookied", "prepare_rvw_y_n",
    *CREDENTIAL_COLUMNS, "exper_name", "subsequent_y_n", "country",
]
REPORT_COLUMNS = [
    "evnt_dt", "context_id", "user_session_guid", "pxp_test_group", "is_cookied", "buyer_ip_country", "browser_type",
    "device_type", "official_conversion_y_n", "starts", "prepare_rvw_y_n", "dones", "login_status",
    *PAGE_FLAGS, "sts_success", "phone_login", "signup", "login_flag", *CREDENTIAL_COLUMNS, "login_error",
    "exper_name", "subsequent_y_n", "country",
]


def is_checkout_token(c: Column) -> Column:
    return F.coalesce(F.startswith(c, F.lit(CHECKOUT_TOKEN_PREFIX)), F.lit(False))


def token_page_flags(auth_events: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per checkout token and day: client attributes and the 26 login page step flags.

    The same step rules as the web login sessions, grouped by the checkout
    token instead of the session (a checkout login is one token).
    """
    src = auth_events.where(
        F.col("evnt_dt").between(F.lit(first_day), F.lit(last_day))
        & (F.col("biz_evnt_key") == FAMILY_LOGIN_UI)
        & F.col("component").isin(LOGIN_COMPONENTS)
        & is_checkout_token(F.col("context_id"))
    )
    return (
        fold_steps(event_columns(src))
        .groupBy(*TOKEN_KEY)
        .agg(
            F.max("geo_cntry").alias("buyer_ip_country"),
            F.max("browser_type").alias("browser_type"),
            F.max("device_type").alias("device_type"),
            F.max("login_status").alias("login_status"),
            F.max("login_error").alias("login_error"),
            *step_flags(step_predicates()),
        )
    )


def token_day_status(auth_events: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each token's latest token-service status event of each day."""
    ev = status_events(auth_events.where(F.col("evnt_dt").between(F.lit(first_day), F.lit(last_day))))
    return first_per_key(ev, TOKEN_KEY, [F.col("evnt_ts").desc(), F.col("evnt_key").desc()]).select(
        *TOKEN_KEY, "auth_req_status", "bizeventname"
    )


def signup_tokens(token_logins: DataFrame, day: dt.date, signup_feed: str = SIGNUP_FEED) -> DataFrame:
    """Tokens created on ``day`` whose last feed marks a sign-up, once each."""
    return (
        token_logins.where((F.col("ec_cre_dt") == F.lit(day)) & is_text("last_feed_name_evnt", signup_feed))
        .select(F.col("ec_token_id").alias("context_id"))
        .distinct()
    )


def customer_tokens(auth_events: DataFrame, day: dt.date) -> DataFrame:
    """Checkout tokens with a known customer on ``day`` (any event family), once each.

    Only that day's partition is read: a token's checkout happens on its
    creation day, and a daily report must not scan the whole log.
    """
    return (
        auth_events.where(
            (F.col("evnt_dt") == F.lit(day))
            & is_checkout_token(F.col("context_id"))
            & F.col("cust_id").isNotNull()
            & (F.col("cust_id") != "#")
        )
        .select("context_id")
        .distinct()
    )


def token_conversions(token_logins: DataFrame, checkout_facts: DataFrame, day: dt.date) -> DataFrame:
    """Checkout starts, completions and the official-conversion mark of the tokens created on ``day``."""
    created = F.col("ec_cre_dt") == F.lit(day)
    token = F.col("ec_token_id").alias("context_id")
    done = token_logins.where(created).groupBy(token).agg(F.max("official_conversion_y_n").alias("official_conversion_y_n"), F.max("dones").alias("dones"))
    started = checkout_facts.where(created).groupBy(token).agg(F.max("starts").alias("starts"))
    return started.join(done, "context_id", "full")


def experiment_tokens(
    starts: DataFrame,
    page_flags: DataFrame,
    day_status: DataFrame,
    signups: DataFrame,
    customers: DataFrame,
    conversions: DataFrame,
    report_date: dt.date,
) -> DataFrame:
    """One row per experiment start of day R-1 with its page funnel and outcome flags."""
    day = day_offset(report_date, -1)
    joined = (
        starts.where(F.col("evnt_dt") == F.lit(day))
        .dropDuplicates(TOKEN_KEY)
        .join(page_flags, TOKEN_KEY, "left")
        .join(day_status, TOKEN_KEY, "left")
        .join(signups.withColumn("_signup", F.lit(1)), "context_id", "left")
        .join(customers.withColumn("_customer", F.lit(1)), "context_id", "left")
        .join(conversions, "context_id", "left")
    )
    outcomes = {
        **{name: flag(F.col(step) == 1) for name, step in PAGE_FLAGS.items()},
        "sts_success": flag(is_text("auth_req_status", STS_SUCCESS_STATUS)),
        "phone_login": flag(is_text("bizeventname", PHONE_LOGIN_EVENT)),
        "signup": flag(F.col("_signup").isNotNull()),
        "login_flag": F.when(F.col("_customer").isNotNull(), F.lit("Loginable")).otherwise(F.lit("Non-Loginable")),
        "subsequent_y_n": F.when(is_text("exper_name", UNCOOKIED_EXPERIENCE), F.lit("N")).otherwise(
            F.col("subsequent_y_n")
        ),
    }
    return joined.withColumns(outcomes).select(*REPORT_COLUMNS)


def hybrid_experiment_tokens(spark: SparkSession, tables_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """Each checkout token that entered the hybrid login experiment the day before the report date."""
    day = day_offset(d(report_date), -1)
    auth, logins = read_table(spark, tables_dir, "auth_events"), read_table(spark, tables_dir, "token_logins")
    return experiment_tokens(
        read_table(spark, tables_dir, "experiment_starts").select(*START_COLUMNS),
        token_page_flags(auth, day, day),
        token_day_status(auth, day, day),
        signup_tokens(logins, day),
        customer_tokens(auth, day),
        token_conversions(logins, read_table(spark, tables_dir, "checkout_facts"), day),
        d(report_date),
    )


# -- daily comparison of the test groups -----------------------------------------------------

GROUP_COLUMNS = ["evnt_dt", "exper_name", "pxp_test_group", "subsequent_y_n"]
GROUP_COUNTS = ["reviewed", "sts_success", "phone_login", "signup", "conversions"]


def experiment_groups(starts: DataFrame, statuses: DataFrame, token_logins: DataFrame) -> DataFrame:
    """Per day, experiment, test group and subsequent flag: started tokens and how many met each goal.

    Every lookup is one row per token (or token-day) before it is joined, so
    repeated rows change nothing and no count exceeds the starts.
    """
    status = statuses.groupBy("evnt_dt", "context_id").agg(
        F.max(is_text("auth_req_status", STS_SUCCESS_STATUS).cast("int")).alias("sts_success"),
        F.max(is_text("bizeventname", PHONE_LOGIN_EVENT).cast("int")).alias("phone_login"),
    )
    token = F.col("ec_token_id").alias("context_id")
    signups = token_logins.where(is_text("last_feed_name_evnt", SIGNUP_FEED)).select(token, F.lit(1).alias("signup"))
    converted = token_logins.where(is_text("official_conversion_y_n", "Y") & (F.col("dones") > 0)).select(
        F.col("ec_cre_dt").alias("evnt_dt"), token, F.lit(1).alias("conversions")
    )
    name = norm("exper_name")
    return (
        starts.dropDuplicates(TOKEN_KEY)
        .join(status, TOKEN_KEY, "left")
        .join(signups.distinct(), "context_id", "left")
        .join(converted.distinct(), TOKEN_KEY, "left")
        .select(
            "evnt_dt",
            name.alias("exper_name"),
            norm("pxp_test_group").alias("pxp_test_group"),
            F.when(name == UNCOOKIED_EXPERIENCE.lower(), F.lit("N")).otherwise(F.col("subsequent_y_n")).alias(
                "subsequent_y_n"
            ),
            (F.col("prepare_rvw_y_n") == 1).cast("int").alias("reviewed"),
            *GROUP_COUNTS[1:],
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count("*").alias("starts"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in GROUP_COUNTS],
        )
    )


def hybrid_experiment_report(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Load the comparison of the hybrid login test groups, replacing every day that has starts."""
    wh = as_warehouse(spark, warehouse, "hybrid-report")
    starts = read_table(spark, tables_dir, "experiment_starts")
    days = [r[0] for r in starts.select("evnt_dt").distinct().collect()]
    if not days:
        return experiment_groups(starts, *_lookups(spark, tables_dir, wh))
    wh.replace_days(experiment_groups(starts, *_lookups(spark, tables_dir, wh)), "hybrid_experiment", "evnt_dt", days)
    stored = wh.read("hybrid_experiment").where(F.col("evnt_dt").isin(days))
    return stored.select(*GROUP_COLUMNS, "starts", *GROUP_COUNTS)


# -- effect of the treatment -------------------------------------------------------------------

TEST_GROUPS = ["control", "treatment"]
# Standard errors on either side of an estimate that a 95% confidence interval spans.
Z_95 = 1.96


def experiment_effect(groups: DataFrame) -> DataFrame:
    """Per experiment and goal, how far the treatment group's rate lies from the control group's.

    ``groups`` are rows of ``experiment_groups``; their days and subsequent
    flags are added up, and other test groups don't count.  The interval is
    that of a difference of two independent shares.  A group without starts
    has no rate, and then there is no effect either.
    """
    totals = groups.where(F.col("pxp_test_group").isin(TEST_GROUPS)).groupBy("exper_name").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("pxp_test_group") == group, F.col(c))), F.lit(0)).alias(f"{group}_{c}")
            for group in TEST_GROUPS
            for c in ["starts", *GROUP_COUNTS]
        ]
    )

    def rate(group: str, goal: str) -> Column:
        starts = F.col(f"{group}_starts")
        return F.when(starts > 0, F.col(f"{group}_{goal}") / starts).alias(f"{group}_rate")

    goals = [F.struct(F.lit(g).alias("metric"), *[rate(group, g) for group in TEST_GROUPS]) for g in GROUP_COUNTS]
    starts = [f"{group}_starts" for group in TEST_GROUPS]
    variances = [F.col(f"{g}_rate") * (1 - F.col(f"{g}_rate")) / F.nullif(f"{g}_starts", F.lit(0)) for g in TEST_GROUPS]
    effect, margin = F.col("treatment_rate") - F.col("control_rate"), Z_95 * F.sqrt(variances[0] + variances[1])
    return totals.select("exper_name", *starts, F.inline(F.array(*goals))).select(
        "exper_name",
        "metric",
        *starts,
        "control_rate",
        "treatment_rate",
        effect.alias("effect"),
        (effect - margin).alias("low"),
        (effect + margin).alias("high"),
    )


def hybrid_experiment_effect(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Effect of each hybrid login experiment on its five goals, over all days of the loaded report."""
    return experiment_effect(hybrid_experiment_report(spark, tables_dir, warehouse))


def _lookups(spark: SparkSession, tables_dir: str, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    return token_status_incremental(spark, tables_dir, warehouse=wh), read_table(spark, tables_dir, "token_logins")
