"""Integrity checks: unique keys and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DuplicateKeyError(ValueError):
    """A table that must hold each key once holds some key twice."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail when ``df`` repeats a key (one aggregate job, partial map-side)."""
    bad = key_violations(df, keys).limit(1).collect()
    if bad:
        raise DuplicateKeyError(f"{what}: key {list(keys)} repeats, e.g. {bad[0].asDict()}")


def _as_text(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, NULLs, exact distinct values and range of each column, one row per column.

    One pass over ``df``: the aggregates of all columns run in one ``agg``
    (Spark expands the distinct counts and deduplicates map-side), then the
    single result row is unpivoted.  Minimum and maximum are taken on the typed
    column and then written as text; strings compare in binary order.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count(F.col(c)).alias(f"_n{i}"),
            F.count_distinct(F.col(c)).alias(f"_d{i}"),
            F.min(F.col(c)).alias(f"_lo{i}"),
            F.max(F.col(c)).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            (F.col("_rows") - F.col(f"_n{i}")).cast("bigint").alias("null_count"),
            F.col(f"_d{i}").cast("bigint").alias("distinct_count"),
            _as_text(one, f"_lo{i}").alias("min_value"),
            _as_text(one, f"_hi{i}").alias("max_value"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
