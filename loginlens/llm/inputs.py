"""Reading corpus tables and shipping vocabulary files to the executors."""

from __future__ import annotations

import os
from sys import getsizeof
from uuid import uuid4

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from loginlens.operators.reuse import checkpoint_dir
from loginlens.sources.tables import read_table

__all__ = ["Remembered", "read_table", "vocabulary", "written"]


class Remembered(dict):
    """Values by word, of which those not used for long are forgotten; all take at most ``most`` bytes.

    Once the words used lately fill half of the memory, they become the older
    half and the former older half goes.  An older word that is used again
    counts as new.  Subclasses find values in ``find``.
    """

    def __init__(self, most: int):
        super().__init__()
        self.half, self.size, self.older = most // 2, 0, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.find(word)
        size = getsizeof(word) + getsizeof(value) + 100
        if size <= self.half // 1000:
            if self.size + size > self.half:
                self.older = dict(self)
                self.clear()
                self.size = 0
            self[word] = value
            self.size += size
        return value


def vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Broadcast the bytes of vocabulary file ``name`` (a few MB, whatever the corpus holds).

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def written(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return a frame that reads it.

    Later steps then read the same rows again, also after executors were lost,
    and their plans start anew at the table.  The folder comes from
    ``spark.checkpoint.dir``; a session without one must name it before it
    calls an operator that runs in several passes.  ``parts`` names columns
    whose values get folders of their own, so a filter on them reads only these.
    """
    folder = checkpoint_dir(df)
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = f"{folder}/{uuid4().hex}"
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
