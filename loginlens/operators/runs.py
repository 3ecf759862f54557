"""Runs of events: rows of one key that follow each other without a long pause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.operators.reuse import materialize


def gap_runs(df: DataFrame, keys: Sequence[str], ts: str, gap: int, distinct: Sequence[str] = ()) -> DataFrame:
    """Cut the rows of each key into runs at pauses longer than ``gap``; one row per run.

    Returns the keys, ``first_ts`` and ``last_ts`` of the run, its number of
    ``rows``, and under its own name the count of distinct non-NULL values of
    each column in ``distinct``.  Keys and times must not be NULL.

    No task sorts the rows of a key.  Time is cut into slots of ``gap + 1``:
    two rows of one slot are never further apart than ``gap``, so a slot lies
    within a single run and is reduced to its ends before the shuffle.  Only
    these ends, at most one pair per slot, are put in order to join runs across
    slots.  The rows then find their run by key and slot, a join that Spark can
    split where one key holds most rows.
    """
    slot = F.floor(F.col(ts) / F.lit(gap + 1)).alias("_slot")
    # Written once, as both the ends and the runs are made from these rows.
    cells = materialize(
        df.groupBy(*keys, slot, *distinct).agg(
            F.min(ts).alias("_low"), F.max(ts).alias("_high"), F.count(F.lit(1)).alias("_rows")
        )
    )
    ends = cells.groupBy(*keys, "_slot").agg(F.min("_low").alias("_from"), F.max("_high").alias("_to"))
    order = Window.partitionBy(*keys).orderBy("_slot")
    follows = F.col("_from") - F.lag("_to").over(order) <= gap
    starts = ends.withColumn("_start", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("_from")))
    runs = starts.select(*keys, "_slot", F.last("_start", ignorenulls=True).over(order).alias("first_ts"))
    return (
        cells.join(runs, [*keys, "_slot"])
        .groupBy(*keys, "first_ts")
        .agg(
            F.max("_high").alias("last_ts"),
            F.sum("_rows").alias("rows"),
            *[F.count_distinct(c).alias(c) for c in distinct],
        )
    )
