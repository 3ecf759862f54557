"""Day loads: one swap per day, safe failures, first loads without rows, control dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from loginlens.sources.warehouse import Warehouse

ONE, TWO, THREE = (dt.date(2026, 3, n) for n in (1, 2, 3))


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "day date, n int")


def _stored(wh):
    return sorted((r.day, r.n) for r in wh.read("t").collect())


def test_days_are_replaced_or_emptied(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace_days(_rows(spark, (ONE, 1), (TWO, 2), (THREE, 3)), "t", "day", [ONE, TWO, THREE])
    wh.replace_days(_rows(spark, (TWO, 5)), "t", "day", since=TWO)
    assert _stored(wh) == [(ONE, 1), (TWO, 5)]


def test_a_failed_load_leaves_the_stored_days(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace_days(_rows(spark, (ONE, 1), (TWO, 2)), "t", "day", [ONE, TWO])
    fails = F.when(F.col("n") == 7, 7).otherwise(F.raise_error("stop"))
    broken = _rows(spark, (ONE, 7), (TWO, 8)).withColumn("n", fails)
    with pytest.raises(Exception, match="stop"):
        wh.replace_days(broken.withColumn("n", F.col("n").cast("int")), "t", "day", [ONE, TWO])
    assert _stored(wh) == [(ONE, 1), (TWO, 2)]


def test_control_dates_keep_their_history(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.control_date("c") is None
    for day in (ONE, THREE, TWO):
        wh.set_control_date("c", day)
        assert wh.control_date("c") == day
    wh.set_control_date("c", None)
    wh.ensure_control_date("c", ONE)
    assert wh.control_date("c") is None
