"""Job tables: day-partitioned Parquet, control dates and progress markers.

A warehouse is a folder of path-based Parquet tables.  Report and event
tables are partitioned by day, and a load replaces whole days:

1. the new rows are written with dynamic partition overwrite, which stages
   each day's files and swaps the whole partition in at job commit;
2. only then are stored days of the load window emptied that got no new rows.

A load that fails therefore leaves every stored day as it was, and running a
load twice leaves the same table.  Progress (the control date, finished days)
is recorded only after the data is written, so a stopped job is simply run
again.

A table that is rewritten as a whole is stored in versions instead: readers
change over when the new version is complete (``publish``).  Tables that a job
needs only while it runs are ``WorkTables``.

The warehouse root defaults to a folder under the session's
``spark.checkpoint.dir``: the shared folder the cluster names for durable
intermediate data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.sources.clustered import default_buckets, read_clustered, write_clustered

VERSION_SCHEMA = "number long, folder string, clustered_by array<string>, buckets int"


def default_warehouse(spark: SparkSession, name: str | None = None) -> "Warehouse":
    """A fresh warehouse under the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass a warehouse path")
    return Warehouse(spark, f"{root.rstrip('/')}/loginlens/{name or 'run'}-{uuid.uuid4().hex[:12]}")


def _iso(day: dt.date | str) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(day)


class Warehouse:
    """Path-based tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- reading -------------------------------------------------------------

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The stored table, or ``None`` when it has never been written."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        try:
            return reader.parquet(self.path(table))
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    # -- whole tables in versions ----------------------------------------------

    def publish(self, df: DataFrame, table: str, clustered_by: Sequence[str] = ()) -> None:
        """Replace a whole table in one step.

        The rows go to a new folder; a single small file then names it as the
        current version.  A load that fails before leaves the old version in
        use, and ``df`` may read the table that it replaces.  Old versions stay
        on disk for readers that began with them; their owner removes them.

        ``clustered_by`` stores the table in sorted buckets of these columns.
        """
        folder, buckets = f"{table}/{uuid.uuid4().hex}", 0
        if clustered_by:
            buckets = default_buckets(self.spark)
            write_clustered(df.repartition(buckets, *clustered_by), self.path(folder), clustered_by, buckets)
        else:
            df.write.parquet(self.path(folder))
        versions = self.read(f"_versions/{table}")
        number = 0 if versions is None else versions.agg(F.max("number")).first()[0] + 1
        row = self.spark.createDataFrame([(number, folder, list(clustered_by), buckets)], VERSION_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path(f"_versions/{table}"))

    def published(self, table: str) -> DataFrame | None:
        """The current version of a table, or ``None`` when none was published."""
        versions = self.read(f"_versions/{table}")
        if versions is None:
            return None
        current = versions.orderBy(F.col("number").desc()).first()
        if current.clustered_by:
            return read_clustered(self.spark, self.path(current.folder), current.clustered_by, current.buckets)
        return self.spark.read.parquet(self.path(current.folder))

    # -- day tables --------------------------------------------------------------

    def stored_days(self, table: str, day_col: str, since: dt.date | None = None) -> list[dt.date]:
        """Days present in a partitioned table (optionally from ``since`` on)."""
        df = self.read(table)
        if df is None or day_col not in df.columns:
            return []
        q = df.select(day_col)
        if since is not None:
            q = q.where(F.col(day_col) >= F.lit(since))
        return sorted(r[0] for r in q.distinct().collect() if r[0] is not None)

    def replace_days(
        self,
        df: DataFrame,
        table: str,
        day_col: str,
        days: Iterable[dt.date] = (),
        since: dt.date | None = None,
    ) -> None:
        """Make the table's rows for the given days exactly the rows of ``df``.

        ``days`` lists the days of the load window; ``since`` adds every stored
        day from that date on.  ``df`` must only hold rows of those days.
        """
        stored = set(self.stored_days(table, day_col))
        window = set(days) | ({x for x in stored if since is not None and x >= since})
        old = sorted(window & stored)
        counted = Observation()
        rows = df.observe(counted, F.count("*").alias("rows"), *[
            F.count_if(F.col(day_col) == F.lit(day)).alias(_iso(day)) for day in old
        ])
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col)
            .parquet(self.path(table))
        )
        clear = [day for day in old if not counted.get[_iso(day)]]
        if self.read(table) is None:
            # An empty day keeps a new table readable when its first load brings no rows.
            clear = [min([*days, *([since] if since is not None else [])])]
        empty = self.spark.createDataFrame([], df.drop(day_col).schema)
        for day in clear:
            empty.write.mode("overwrite").parquet(f"{self.path(table)}/{day_col}={_iso(day)}")

    # -- control dates and progress ---------------------------------------------

    def control(self, name: str) -> DataFrame | None:
        """The latest version of a control table; earlier ones stay, so a stopped write loses nothing."""
        versions = self.read(f"_control/{name}")
        if versions is None:
            return None
        latest = versions.agg(F.max("version")).first()[0]
        return versions.where(F.col("version") == F.lit(latest)).where("NOT unset").select("max_date")

    def control_date(self, name: str) -> dt.date | None:
        """The checkpoint date of a one-row control table.

        ``None`` when the table is missing or empty (nothing is loaded); more
        than one row is an error.
        """
        df = self.control(name)
        if df is None:
            return None
        rows = df.limit(2).collect()
        if len(rows) > 1:
            raise ValueError(f"control table {name} holds more than one row")
        return rows[0][0] if rows else None

    def set_control_date(self, name: str, day: dt.date | None) -> None:
        versions = self.read(f"_control/{name}")
        version = 0 if versions is None else versions.agg(F.max("version")).first()[0] + 1
        row = self.spark.createDataFrame([(day, day is None)], "max_date date, unset boolean")
        row.coalesce(1).write.mode("overwrite").parquet(self.path(f"_control/{name}/version={version}"))

    def ensure_control_date(self, name: str, initial: dt.date | None) -> None:
        """Create the control table with ``initial`` if it does not exist yet."""
        if self.control(name) is None and initial is not None:
            self.set_control_date(name, initial)

    def done_days(self, job: str) -> set[dt.date]:
        df = self.read(f"_progress/{job}")
        return set() if df is None else {r[0] for r in df.select("day").distinct().collect()}

    def mark_done(self, job: str, days: Iterable[dt.date]) -> None:
        schema = T.StructType([T.StructField("day", T.DateType())])
        rows = [(d,) for d in days]
        if rows:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
                self.path(f"_progress/{job}")
            )

    # -- statistics ---------------------------------------------------------------

    def analyzed(self, table: str, columns: Iterable[str], day_col: str | None = None, days: Iterable[dt.date] = ()) -> DataFrame:
        """Read a table through the catalog after computing statistics of ``columns``.

        With ``day_col`` only the partitions of ``days`` are registered, so a
        load analyses, and then reads, just the days that it wrote.  The
        optimizer plans with the statistics where ``spark.sql.cbo.enabled`` is
        set.
        """
        # One catalog name per warehouse folder, so two warehouses never share an entry.
        suffix = uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:10]
        name = f"analyzed_{table.replace('/', '_').replace('.', '_')}_{suffix}"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if day_col is None:
            self.spark.catalog.createTable(name, path=self.path(table), source="parquet")
        else:
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read(table).schema)
            self.spark.sql(
                f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY (`{day_col}`) LOCATION '{self.path(table)}'"
            )
            parts = " ".join(
                f"PARTITION (`{day_col}` = DATE'{_iso(day)}') LOCATION '{self.path(table)}/{day_col}={_iso(day)}'"
                for day in days
            )
            if parts:
                self.spark.sql(f"ALTER TABLE {name} ADD {parts}")
        self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(columns)}")
        return self.spark.table(name)


class WorkTables:
    """Tables that one run of a job needs until its results are stored.

    ::

        with WorkTables(warehouse, "login-2026-03-28") as work:
            events = work.write(events, "events")

    They are Parquet, so later steps read only the columns they use and a lost
    executor costs a read, not a computation.  At the end, also of a failed
    run, the tables written in this run are removed.  Should a run be killed,
    its repeat under the same job name writes the same tables anew and removes
    them.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self.warehouse, self.job = warehouse, job
        self.written: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = self.warehouse.path(f"_work-{self.job}-{name}")
        self.written.append(path)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "WorkTables":
        return self

    def __exit__(self, *_) -> None:
        spark = self.warehouse.spark
        for path in self.written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = []
