"""One row per key: earliest, latest, or top-k.

``row_number`` followed directly by a filter on it lets Catalyst insert a
``WindowGroupLimit``: each map task keeps only its top rows per key before the
shuffle, so a hot key does not ship all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str | None = None
) -> DataFrame:
    """The first ``k`` rows of each key in ``order``; optionally keep the rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first whole row of each key in ``order`` (give a full tie-break)."""
    return top_k_per_key(df, keys, order, 1)
