"""Table updates as DataFrame transforms.

Parquet tables cannot be updated in place, so an ``UPDATE ... FROM`` becomes
a left join with a match marker followed by one ``select``.  Every new value
is computed from the old row, and the marker (not ``coalesce``) decides
whether a row was matched, so NULL can be assigned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.operators.checks import assert_unique

SRC = "_src_"


def src(name: str) -> Column:
    """Refer to a source column inside ``update_from`` assignments and filters."""
    return F.col(SRC + name)


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column) -> DataFrame:
    """Assign columns on rows that satisfy ``where``; other rows keep their values."""
    return df.withColumns(
        {c: F.when(F.coalesce(where, F.lit(False)), v).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column] | Callable[[], Mapping[str, Column]],
    where: Column | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """``UPDATE target FROM source SET ... WHERE target.on = source.on AND where``.

    Source columns are available as ``src(name)``.  The row count is kept: the
    source must hold each key once, which is checked unless the caller
    guarantees it.
    """
    if check_unique:
        assert_unique(source, on, "update source")
    s = source.select(*[F.col(c).alias(SRC + c) for c in source.columns]).withColumn(SRC + "matched", F.lit(True))
    cond = [target[c] == F.col(SRC + c) for c in on]
    joined = target.join(s, cond, "left")
    hit = F.col(SRC + "matched").isNotNull()
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    assigns = assignments() if callable(assignments) else assignments
    out = [F.when(hit, assigns[c]).otherwise(F.col(c)).alias(c) if c in assigns else F.col(c) for c in target.columns]
    return joined.select(*out)
