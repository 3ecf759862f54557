"""Tables clustered by key: stored in sorted buckets, so later joins and groupings by that key need no shuffle.

Spark only knows buckets of catalog tables.  Each clustered table is therefore
registered in the session's catalog under a name made from its path; a new
session registers it again from the path, the key and the number of buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def default_buckets(spark: SparkSession) -> int:
    """As many buckets as shuffles have partitions: then only the other side of a join is shuffled."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _catalog_name(path: str) -> str:
    return f"clustered_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"


def write_clustered(df: DataFrame, path: str, by: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` in sorted buckets of the columns ``by``; return the stored table.

    Rows should already lie together by ``by``, as after a grouping, a join or
    ``repartition`` on it; otherwise every task writes a file per bucket.
    """
    spark = df.sparkSession
    n = buckets or default_buckets(spark)
    name = _catalog_name(path)
    df.write.format("parquet").bucketBy(n, *by).sortBy(*by).option("path", path).saveAsTable(name)
    return spark.table(name)


def read_clustered(spark: SparkSession, path: str, by: Sequence[str], buckets: int) -> DataFrame:
    """The table that ``write_clustered`` stored at ``path``, also in another session."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        keys = ", ".join(f"`{c}`" for c in by)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name)
