"""Load raw server event files into the partitioned event table.

Rows are checked before they are loaded.  A malformed row goes to a
quarantine table with its reason; a well-formed row is merged on
``evnt_key``: replayed copies of an event are identical, so one copy is kept
and a key already stored is never added again.  The merge only reads the
stored partitions of the days present in the batch, since a copy of an event
carries the event's own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.sources.tables import AUTH_EVENTS_SCHEMA
from loginlens.sources.warehouse import Warehouse

EVENT_TABLE = "auth_events"
QUARANTINE_TABLE = "auth_events_quarantine"
FAMILIES = [37, 55, 140]


def malformed_reason() -> Column:
    """Why a row cannot be loaded, or NULL when it can."""
    utc_day = F.date_from_unix_date(F.floor(F.col("evnt_ts_epoch") / 86400).cast("int"))
    return (
        F.when(~F.col("evnt_ts_msecs").between(0, 999) | F.col("evnt_ts_msecs").isNull(), F.lit("msecs_out_of_range"))
        .when(~F.col("biz_evnt_key").isin(FAMILIES) | F.col("biz_evnt_key").isNull(), F.lit("unknown_event_family"))
        .when((F.col("evnt_dt") != utc_day) | F.col("evnt_dt").isNull(), F.lit("date_not_utc_day_of_time"))
    )


def ingest_auth_events(spark: SparkSession, source: str, wh: Warehouse) -> DataFrame:
    """Load the event files at ``source``; return the loaded event table."""
    raw = spark.read.schema(AUTH_EVENTS_SCHEMA).parquet(source).withColumn("reason", malformed_reason())
    raw = raw.persist()
    try:
        bad = raw.where(F.col("reason").isNotNull()).dropDuplicates()
        stored_bad = wh.read(QUARANTINE_TABLE)
        if stored_bad is not None:
            bad = bad.join(stored_bad.select("evnt_key", "reason").distinct(), ["evnt_key", "reason"], "left_anti")
        bad.write.mode("append").parquet(wh.path(QUARANTINE_TABLE))

        good = raw.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["evnt_key"])
        days = [r[0] for r in good.select("evnt_dt").distinct().collect()]
        stored = wh.read(EVENT_TABLE, AUTH_EVENTS_SCHEMA)
        if stored is not None and days:
            seen = stored.where(F.col("evnt_dt").isin(days)).select("evnt_key")
            good = good.join(seen, ["evnt_key"], "left_anti")
        good.write.mode("append").partitionBy("evnt_dt").parquet(wh.path(EVENT_TABLE))
    finally:
        raw.unpersist()
    return wh.read(EVENT_TABLE, AUTH_EVENTS_SCHEMA).select(*[f.name for f in AUTH_EVENTS_SCHEMA.fields])


def auth_events_ingest(spark: SparkSession, tables_dir: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Load ``{tables_dir}/auth_events.parquet`` into a warehouse event table and return it."""
    from loginlens.plans.web_login_jobs import as_warehouse
    from loginlens.sources.tables import table_path

    wh = as_warehouse(spark, warehouse, "ingest")
    return ingest_auth_events(spark, table_path(tables_dir, "auth_events"), wh)


# DuckDB statement of the loaded table for one load of the raw file: one row per
# distinct evnt_key among well-formed rows (the tests compare).
AUTH_EVENTS_INGEST_SQL = """
SELECT DISTINCT * FROM auth_events
WHERE evnt_ts_msecs BETWEEN 0 AND 999 AND biz_evnt_key IN (37, 55, 140)
  AND evnt_dt = CAST(to_timestamp(evnt_ts_epoch) AT TIME ZONE 'UTC' AS DATE)
"""
