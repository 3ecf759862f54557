"""Token history: result, clustering, failed loads; versions and work tables of a warehouse."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from loginlens.sources.warehouse import Warehouse, WorkTables


def test_a_session_without_the_catalog_entry_reads_the_buckets(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish(spark.range(100).withColumn("v", F.col("id") * 2), "t", ["id"])
    for table in spark.catalog.listTables():
        if table.name.startswith("clustered_"):
            spark.sql(f"DROP TABLE {table.name}")
    again = wh.published("t")
    assert again.agg(F.sum("v")).first()[0] == 9900
    assert "Exchange" not in again.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()


def test_a_failed_version_leaves_the_old_one(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.published("t") is None
    wh.publish(spark.range(3), "t")
    with pytest.raises(Exception, match="stop"):
        wh.publish(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop")))), "t")
    assert wh.published("t").count() == 3
    # A new version may be made from the old one.
    wh.publish(wh.published("t").union(spark.range(4)), "t")
    assert wh.published("t").count() == 7


def test_work_tables_leave_nothing_also_after_a_stop(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    # A killed run never leaves the block.
    WorkTables(wh, "job").write(spark.range(5), "rows")
    assert os.listdir(tmp_path)
    with WorkTables(wh, "job") as work:
        assert work.write(spark.range(7), "rows").count() == 7
    assert os.listdir(tmp_path) == []
    with pytest.raises(KeyError), WorkTables(wh, "job") as work:
        work.write(spark.range(7), "rows")
        raise KeyError
    assert os.listdir(tmp_path) == []


def test_statistics_of_the_loaded_days_reach_the_plan(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    days = [dt.date(2026, 3, n) for n in (1, 2, 3)]
    rows = [(day, i % 4) for day in days for i in range(100)]
    wh.replace_days(spark.createDataFrame(rows, "day date, n int"), "t", "day", days)
    spark.conf.set("spark.sql.cbo.enabled", "true")
    try:
        loaded = wh.analyzed("t", ["n"], "day", days[1:])
        stats = loaded._jdf.queryExecution().optimizedPlan().stats()
        assert stats.rowCount().get() == 200
        few = loaded.where("n = 1")._jdf.queryExecution().optimizedPlan().stats()
        assert few.rowCount().get() == 50
    finally:
        spark.conf.unset("spark.sql.cbo.enabled")
    assert loaded.count() == 200
