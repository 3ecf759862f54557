"""Join operators with SQL semantics the plain DataFrame joins lack."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def not_in(df: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows whose ``col`` is ``NOT IN (SELECT key_col FROM keys)``, NULL-aware.

    SQL semantics: ``x NOT IN (list)`` holds only when the list is empty, or
    when ``x`` is not NULL, the list holds no NULL and no element equals ``x``.
    One NULL in the list therefore removes every row.  A ``left_anti`` join does the matching without forcing a
    broadcast of a list that grows with the data; a scalar subquery counting
    NULL keys is the guard.
    """
    k = keys.select(F.col(key_col).alias("_k"))
    null_keys = k.where(F.col("_k").isNull()).select(F.count(F.lit(1)))
    non_null = k.where(F.col("_k").isNotNull()).distinct()
    kept = df.join(non_null, df[col] == F.col("_k"), "left_anti")
    list_size = k.select(F.count(F.lit(1)))
    return kept.where(
        (null_keys.scalar() == 0) & (F.col(col).isNotNull() | (list_size.scalar() == 0))
    )


def presence_flag(df: DataFrame, keys: DataFrame, on: Sequence[tuple[str, str]], name: str) -> DataFrame:
    """Add ``name`` = 1 when the row's key occurs in ``keys``, else 0; row count unchanged."""
    kcols = [k for _, k in on]
    marks = keys.select(*kcols).dropDuplicates().withColumn("_present", F.lit(1))
    cond = [df[a] == marks[b] for a, b in on]
    return (
        df.join(marks, cond, "left")
        .withColumn(name, F.coalesce(F.col("_present"), F.lit(0)))
        .drop("_present", *[b for a, b in on if a != b])
        .select(*df.columns, name)
    )


def asof_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[Column],
    left_ts: str,
    right_ts: str,
    left_id: str,
    right_id: str,
    tolerance: int,
) -> DataFrame:
    """For each left row, the earliest right row of another id within a time band.

    Matches need equal ``keys`` (expressions evaluated on both sides), a
    different id, and ``left_ts <= right_ts <= left_ts + tolerance``; among them
    the smallest ``(right_ts, right_id)`` wins.  Returns the key values as
    ``_k0, _k1, ...`` with ``(left_id, match_id, match_ts)`` for left rows that
    have a match.

    No pairs are formed.  Time is cut into buckets of ``tolerance``; a left row
    looks in its own bucket, where each right row is present twice (its own
    bucket and the one before), so every candidate is in the left row's
    partition.  Within a partition a descending running ``last`` finds the
    nearest right row at or after each left row in one sorted pass; when that
    row carries the left row's own id, its precomputed successor is used.  Each
    right id must occur once.  A hot device is split by time into partitions
    holding one tolerance span each.
    """
    key_names = [f"_k{i}" for i in range(len(keys))]

    def bucket(ts: str) -> Column:
        return F.floor(F.col(ts) / F.lit(tolerance)).cast("bigint")

    r = right.select(
        *[k.alias(n) for k, n in zip(keys, key_names)],
        F.col(right_ts).cast("bigint").alias("_ts"),
        F.col(right_id).alias("_id"),
        bucket(right_ts).alias("_b0"),
    )
    r = r.withColumn("_b", F.explode(F.array(F.col("_b0"), F.col("_b0") - 1))).drop("_b0")
    part = [*key_names, "_b"]
    wr = Window.partitionBy(*part).orderBy("_ts", "_id")
    r = r.withColumns(
        {"_next_ts": F.lead("_ts").over(wr), "_next_id": F.lead("_id").over(wr)}
    ).select(
        *part,
        "_ts",
        F.lit(1).alias("_side"),
        F.lit(None).cast("string").alias("_lid"),
        F.struct(
            F.col("_ts").alias("ts"),
            F.col("_id").alias("id"),
            F.col("_next_ts").alias("next_ts"),
            F.col("_next_id").alias("next_id"),
        ).alias("_cand"),
        F.col("_id").alias("_order_id"),
    )
    lft = left.select(
        *[k.alias(n) for k, n in zip(keys, key_names)],
        bucket(left_ts).alias("_b"),
        F.col(left_ts).cast("bigint").alias("_ts"),
        F.lit(0).alias("_side"),
        F.col(left_id).alias("_lid"),
        F.lit(None).cast(r.schema["_cand"].dataType).alias("_cand"),
        F.col(left_id).alias("_order_id"),
    )
    both = r.unionByName(lft)
    wd = (
        Window.partitionBy(*part)
        .orderBy(F.col("_ts").desc(), F.col("_side").desc(), F.col("_order_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = both.withColumn("_near", F.last("_cand", ignorenulls=True).over(wd)).where(F.col("_side") == 0)
    own = F.col("_near.id") == F.col("_lid")
    pick_id = F.when(own, F.col("_near.next_id")).otherwise(F.col("_near.id"))
    pick_ts = F.when(own, F.col("_near.next_ts")).otherwise(F.col("_near.ts"))
    return (
        nearest.select(
            *key_names, F.col("_lid").alias(left_id), pick_id.alias("match_id"), pick_ts.alias("match_ts"), "_ts"
        )
        .where(F.col("match_id").isNotNull() & (F.col("match_ts") <= F.col("_ts") + F.lit(tolerance)))
        .drop("_ts")
    )


def next_after(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, take: Sequence[str], span: int
) -> DataFrame:
    """Add to each left row the earliest right row of the same key that is strictly later, however late.

    The columns ``take`` of that right row are added, NULL when there is none;
    ``right_ts`` is its time.  Of right rows at one time the one with the
    smallest ``take`` values, compared in order, wins.  Keys and times must
    not be NULL; columns of ``take`` must not be columns of ``left``.

    Both sources are united and read in one sorted pass from late to early, in
    which each left row sees the last right row before it.  Keys are split into
    slots of ``span`` time units, so no task holds all rows of a busy key.  A
    slot also gets the first right row of the slots after it; these come from
    one pre-aggregated row per key and slot.
    """
    found = F.struct(F.col(right_ts).alias("_at"), *[F.col(c) for c in take])
    slot = F.floor(F.col("_ts") / F.lit(span))
    r = right.select(F.col(key).alias("_key"), F.col(right_ts).alias("_ts"), found.alias("_found"))
    row = F.struct(*[F.col(c) for c in left.columns])
    l_ = left.select(F.col(key).alias("_key"), F.col(left_ts).alias("_ts"), row.alias("_row"))
    both = l_.unionByName(r, allowMissingColumns=True).withColumn("_slot", slot)

    slots = both.groupBy("_key", "_slot").agg(F.min("_found").alias("_first"), F.count("_row").alias("_asks"))
    after = Window.partitionBy("_key").orderBy(F.col("_slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    borders = (
        slots.withColumn("_found", F.last("_first", ignorenulls=True).over(after))
        .where((F.col("_asks") > 0) & F.col("_found").isNotNull())
        .select("_key", "_slot", F.col("_found._at").alias("_ts"), "_found")
    )
    # At one time left rows come first, as they only take later rows; the smallest right row comes last and wins.
    backwards = (
        Window.partitionBy("_key", "_slot")
        .orderBy(F.col("_ts").desc(), F.col("_row").isNull(), F.col("_found").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.unionByName(borders, allowMissingColumns=True)
        .withColumn("_next", F.last("_found", ignorenulls=True).over(backwards))
        .where(F.col("_row").isNotNull())
        .select("_row.*", *[F.col(f"_next.{c}").alias(c) for c in take])
    )
