"""Data quality and profiling of the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.functions.payload import payload_field, payload_long
from loginlens.operators.checks import column_profile
from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse

# Keyed raw tables and their keys.
KEYED_TABLES = [
    ("auth_events", ["evnt_key"]),
    ("app_events", ["evnt_key"]),
    ("app_sessions", ["sessn_id"]),
    ("checkout_facts", ["ec_token_id", "ec_cre_dt"]),
    ("token_logins", ["ec_token_id", "ec_cre_dt"]),
    ("token_errors", ["ec_token_id"]),
    ("merchants", ["rcvr_id"]),
    ("countries", ["cntry_code"]),
]
PROFILE_COLUMNS = ["evnt_dt", "evnt_ts_epoch", "component", "context_id", "correlation_id", "geo_cntry"]
LOAD_DELAY_DAYS = 2
PAYLOAD_TEXT_FIELDS = [
    "ul_process_state", "sub_state_name", "channel", "device_type", "browser_type", "client_os", "device_name",
    "login_status", "login_error", "token_status", "experimentation_experience", "global_session_id", "authchpt",
    "user_session_guid_hdr", "error_code",
]


def utc_day(ts: str, dtype: T.DataType) -> Column:
    """UTC calendar day of a timestamp column, whatever the session time zone.

    Zone-free timestamps already hold UTC wall-clock time; zoned ones are
    converted through epoch seconds.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(F.col(ts))
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def is_late(auth_events: DataFrame) -> Column:
    """Whether a row landed after its day's scheduled load (day + 2)."""
    return utc_day("ingest_ts", auth_events.schema["ingest_ts"].dataType) >= F.date_add(F.col("evnt_dt"), LOAD_DELAY_DAYS)


def late_event_days(auth_events: DataFrame) -> DataFrame:
    """Rows per event day and family that landed after that day's scheduled load (day + 2)."""
    late = is_late(auth_events)
    return auth_events.groupBy("evnt_dt", "biz_evnt_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.count_distinct(F.when(late, F.col("sessn_id"))).cast("bigint").alias("late_sessions"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def _key_text(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, per keyed table.

    Single-column keys skip NULL values; a two-column key is written as its
    parts joined by ``|`` with NULL parts as the empty string.
    """
    parts = []
    for name, keys in KEYED_TABLES:
        df = tables[name]
        src = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
        counted = (
            src.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .where(F.col("row_count") > 1)
        )
        if len(keys) == 1:
            text = _key_text(counted, keys[0])
        else:
            text = F.concat_ws("|", *[F.coalesce(_key_text(counted, k), F.lit("")) for k in keys])
        parts.append(counted.select(F.lit(name).alias("table_name"), text.alias("key_value"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payload_fields(auth_events: DataFrame) -> DataFrame:
    """Every server event widened with typed payload fields (uncut, NULL when absent)."""
    return auth_events.select(
        "evnt_key",
        "evnt_dt",
        "biz_evnt_key",
        payload_long("payload", "event_time").alias("event_time"),
        *[payload_field("payload", k).alias(k) for k in PAYLOAD_TEXT_FIELDS],
    )


def approx_distinct_sessions(auth_events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct sessions and exact rows per event day and family.

    The HyperLogLog++ sketch is merged map-side, so each task ships a fixed-size
    sketch per group instead of its distinct session ids.  ``rsd = 0.005``
    (2^16 registers) keeps small groups, where register collisions dominate,
    within a few percent; smaller values make the generated code too large.
    """
    return auth_events.groupBy("evnt_dt", "biz_evnt_key").agg(
        F.approx_count_distinct("sessn_id", rsd).cast("double").alias("sessions_approx"),
        F.count(F.lit(1)).cast("bigint").alias("rows_exact"),
    )


def late_event_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_event_days(read_table(spark, tables_dir, "auth_events"))


def unique_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_violations({name: read_table(spark, tables_dir, name) for name, _ in KEYED_TABLES})


def payload_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_fields(read_table(spark, tables_dir, "auth_events"))


def approx_distinct_sessions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_sessions(read_table(spark, tables_dir, "auth_events"))


def column_profile_query(spark: SparkSession, tables_dir: str, store_statistics: bool = True) -> DataFrame:
    """Profile chosen event columns; also store them as catalog column statistics."""
    if store_statistics:
        events = Warehouse(spark, tables_dir).analyzed("auth_events.parquet", PROFILE_COLUMNS)
    else:
        events = read_table(spark, tables_dir, "auth_events")
    return column_profile(events, PROFILE_COLUMNS)



# -- reference statements ----------------------------------------------------------
# DuckDB statements of the same results over the raw tables; the tests compare.

LATE_EVENT_DAYS_SQL = """
SELECT evnt_dt, biz_evnt_key, count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE ingest_ts >= CAST(evnt_dt + INTERVAL 2 DAY AS TIMESTAMP))::BIGINT AS late_rows,
  count(DISTINCT sessn_id) FILTER (WHERE ingest_ts >= CAST(evnt_dt + INTERVAL 2 DAY AS TIMESTAMP))::BIGINT
    AS late_sessions,
  max(ingest_ts) AS last_ingest_ts
FROM auth_events GROUP BY evnt_dt, biz_evnt_key
"""


def _violations_sql() -> str:
    parts = []
    for name, keys in KEYED_TABLES:
        if len(keys) == 1:
            k = keys[0]
            parts.append(
                f"SELECT '{name}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*)::BIGINT AS row_count"
                f" FROM {name} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
            )
        else:
            text = " || '|' || ".join(
                f"coalesce(strftime({k}, '%Y-%m-%d'), '')" if k.endswith("_dt") else f"coalesce(CAST({k} AS VARCHAR), '')"
                for k in keys
            )
            parts.append(
                f"SELECT '{name}' AS table_name, {text} AS key_value, count(*)::BIGINT AS row_count"
                f" FROM {name} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(parts)


UNIQUE_KEY_VIOLATIONS_SQL = _violations_sql()

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count({c}))::BIGINT AS null_count,"
    f" count(DISTINCT {c})::BIGINT AS distinct_count,"
    + (
        f" strftime(min({c}), '%Y-%m-%d') AS min_value, strftime(max({c}), '%Y-%m-%d') AS max_value"
        if c == "evnt_dt"
        else f" CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value"
    )
    + " FROM auth_events"
    for c in PROFILE_COLUMNS
)

PAYLOAD_FIELDS_SQL = (
    "SELECT evnt_key, evnt_dt, biz_evnt_key, CASE WHEN regexp_full_match(et, '[+-]?[0-9]+')"
    " THEN TRY_CAST(et AS BIGINT) END AS event_time, "
    + ", ".join(f"regexp_extract_all(payload, '(?:^|&){k}=([^&]*)', 1)[1] AS {k}" for k in PAYLOAD_TEXT_FIELDS)
    + " FROM (SELECT *, regexp_extract_all(payload, '(?:^|&)event_time=([^&]*)', 1)[1] AS et FROM auth_events)"
)
