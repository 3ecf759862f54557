"""Compute a frame once for several consumers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    sc = df.sparkSession.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
    return named or None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read later steps from there.

    A frame read by several later steps (a day's event slice feeds five of
    them) would otherwise be recomputed, with its scan and payload parsing,
    in every branch of the plan.  It is stored as Parquet, so each step reads
    only its columns, and a lost executor costs a re-read of the written files
    rather than a rerun of the whole chain.  Without a checkpoint folder the
    frame is returned as it is and Spark recomputes it per branch.
    """
    folder = checkpoint_dir(df)
    if folder is None:
        return df
    path = f"{folder}/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
