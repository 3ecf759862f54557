"""Retention: how many of each day's new customers log in again in the weeks after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginlens.functions.text import starts_text
from loginlens.plans.recovery import successful_logins
from loginlens.sources.tables import read_table


def retention(logins: DataFrame) -> DataFrame:
    """Per day of first login and week since then: customers who logged in, and the size of that day's cohort.

    ``logins`` needs ``cust_id`` and ``evnt_dt``.  They are first reduced to
    one row per customer and day, so a customer with very many logins adds no
    more rows than there are days.  Logins of unknown customers and of service
    accounts don't count.
    """
    known = (F.col("cust_id") != "#") & ~starts_text("cust_id", "EAP") & F.col("evnt_dt").isNotNull()
    days = logins.where(known).select("cust_id", "evnt_dt").distinct()
    first = F.min("evnt_dt").over(Window.partitionBy("cust_id"))
    weeks = (
        days.withColumn("cohort_dt", first)
        .withColumn("weeks_later", F.floor(F.date_diff("evnt_dt", "cohort_dt") / 7).cast("int"))
        .select("cust_id", "cohort_dt", "weeks_later")
        .distinct()
    )
    counts = weeks.groupBy("cohort_dt", "weeks_later").agg(F.count("*").alias("customers"))
    # Every customer of a cohort logged in in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_dt"))
    return counts.withColumn("cohort_size", size)


def login_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of customers by the day of their first successful login on web or app."""
    events = [read_table(spark, tables_dir, name) for name in ("auth_events", "app_events")]
    return retention(successful_logins(*events))


# DuckDB statement of the same result over the raw tables.
LOGIN_RETENTION_SQL = """
WITH logins AS (
  SELECT cust_id, evnt_dt FROM auth_events
  WHERE biz_evnt_key = 37
    AND lower(rtrim(regexp_extract_all(payload, '(?:^|&)login_status=([^&]*)', 1)[1])) = 'success'
  UNION ALL
  SELECT cust_id, evnt_dt FROM app_events
  WHERE lower(rtrim(page_group)) IN ('mobile:app:login:success:', 'mobile:app:relogin:userpreviewlogin:success',
    'mobile:app:relogin:userpreviewlogin:success::')
),
known AS (SELECT * FROM logins WHERE cust_id <> '#' AND cust_id NOT ILIKE 'EAP%'),
cohorts AS (SELECT cust_id, min(evnt_dt) AS cohort_dt FROM known GROUP BY cust_id),
sizes AS (SELECT cohort_dt, count(*) AS cohort_size FROM cohorts GROUP BY cohort_dt)
SELECT cohort_dt, ((evnt_dt - cohort_dt) // 7)::INTEGER AS weeks_later, count(DISTINCT cust_id) AS customers, cohort_size
FROM known JOIN cohorts USING (cust_id) JOIN sizes USING (cohort_dt)
GROUP BY ALL
"""
