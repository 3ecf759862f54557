"""Failed web logins: runs of failures from one address, a sign of password guessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.payload import payload_field
from loginlens.functions.text import is_text
from loginlens.functions.times import event_ts
from loginlens.operators.runs import gap_runs
from loginlens.plans.common import FAMILY_LOGIN_UI
from loginlens.sources.tables import read_table

LONGEST_PAUSE_MS = 3_600_000


def login_failures(auth_events: DataFrame) -> DataFrame:
    """One row per failed web login from a known address; replayed copies count once."""
    failed = is_text(payload_field("payload", "login_status", 256), "failed")
    known = F.col("buyer_ip").isNotNull() & (F.col("buyer_ip") != "#")
    return (
        auth_events.where((F.col("biz_evnt_key") == FAMILY_LOGIN_UI) & known & failed)
        .select(
            "evnt_key",
            "buyer_ip",
            event_ts().alias("failed_ts"),
            F.nullif("sessn_id", F.lit("#")).alias("sessions"),
            F.nullif("cust_id", F.lit("#")).alias("customers"),
        )
        .dropDuplicates(["evnt_key"])
    )


def failure_runs(failures: DataFrame, longest_pause_ms: int = LONGEST_PAUSE_MS) -> DataFrame:
    """Runs of failures per address with their number, sessions and customers; single failures included."""
    runs = gap_runs(failures, ["buyer_ip"], "failed_ts", longest_pause_ms, ["sessions", "customers"])
    return runs.select("buyer_ip", "first_ts", "last_ts", F.col("rows").alias("failures"), "sessions", "customers")


def failed_login_runs(spark: SparkSession, tables_dir: str, longest_pause_ms: int = LONGEST_PAUSE_MS) -> DataFrame:
    """Runs of failed web logins from one address, each failure at most an hour after the one before."""
    return failure_runs(login_failures(read_table(spark, tables_dir, "auth_events")), longest_pause_ms)


# DuckDB statement of the same result over the raw table; the tests compare.
FAILED_LOGIN_RUNS_SQL = """
WITH failures AS (
  SELECT DISTINCT ON (evnt_key) buyer_ip, evnt_ts_epoch * 1000 + evnt_ts_msecs AS ts,
    nullif(sessn_id, '#') AS sessn_id, nullif(cust_id, '#') AS cust_id
  FROM auth_events
  WHERE biz_evnt_key = 37 AND buyer_ip <> '#'
    AND lower(rtrim(regexp_extract_all(payload, '(?:^|&)login_status=([^&]*)', 1)[1])) = 'failed'
),
opened AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY buyer_ip ORDER BY ts) <= 3600000 AS follows FROM failures
),
numbered AS (
  SELECT *, count(*) FILTER (follows IS NOT TRUE)
    OVER (PARTITION BY buyer_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run
  FROM opened
)
SELECT buyer_ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS failures,
  count(DISTINCT sessn_id) AS sessions, count(DISTINCT cust_id) AS customers
FROM numbered GROUP BY buyer_ip, run
"""
