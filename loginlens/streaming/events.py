"""Streaming versions of the event slice, token sessions, challenge events and token status."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.plans.challenges import EVENT_COLUMNS as CHALLENGE_COLUMNS
from loginlens.plans.challenges import challenge_events
from loginlens.plans.checkout import STATUS_COLUMNS, status_events
from loginlens.plans.web_login import EVENT_COLUMNS, login_events, token_sessions
from loginlens.operators.ranking import first_per_key
from loginlens.sources.tables import AUTH_EVENTS_SCHEMA


def read_event_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Event files landing in ``landing_dir``, read as a stream with the declared schema.

    Files are taken in arrival order; ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(AUTH_EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer, available_now: bool) -> None:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def login_events_stream(
    events: DataFrame,
    session_lists: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> None:
    """Keep the web login event slice of every day up to date from the event stream.

    Each row is sliced by the rules of its own day (the partner-login list of
    that day, read as a static table); late rows land in their day's
    partition.  The file sink commits each micro-batch exactly once.
    """
    sliced = login_events(events, session_lists, None, None).select(*EVENT_COLUMNS)
    writer = (
        sliced.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("evnt_dt")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    _run(writer, available_now)


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist, checked through the Hadoop file system of each path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            out.append(p)
    return out


def _stored_before(spark: SparkSession, output_dir: str, batch_id: int, days: list) -> DataFrame | None:
    """Rows stored by earlier micro-batches, read only from the folders of the given event days."""
    paths = _existing(spark, [f"{output_dir}/evnt_dt={d.isoformat()}" for d in days])
    if not paths:
        return None
    stored = spark.read.option("basePath", output_dir).parquet(*paths)
    return stored.where(F.col("batch_id") != F.lit(batch_id)).drop("batch_id")


def _dedup_sink(
    output_dir: str, keys: list[str], transform: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: transform the batch, then add only rows whose key is not stored yet.

    The transformation runs on each micro-batch as a static frame, so no
    streaming state is kept; the stored output is the memory of what was seen.
    Output lives under ``evnt_dt=D/batch_id=N``: a replayed batch overwrites
    only its own folders (dynamic partition overwrite), and since a copy of an
    event carries the event's own day, the check against earlier batches lists
    and reads only the folders of the days present in the batch.  New rows are
    gathered by day before the write: otherwise each shuffle task would add a
    small file to every day, and later batches would open them all.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch).dropDuplicates(keys).persist()
        try:
            days = [r[0] for r in rows.select("evnt_dt").distinct().collect() if r[0] is not None]
            stored = _stored_before(batch.sparkSession, output_dir, batch_id, days) if days else None
            new = rows if stored is None else rows.join(stored.select(*keys), keys, "left_anti")
            (
                new.withColumn("batch_id", F.lit(batch_id))
                .hint("rebalance", F.col("evnt_dt"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("evnt_dt", "batch_id")
                .parquet(output_dir)
            )
        finally:
            rows.unpersist()

    return sink


def token_sessions_stream(events: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> None:
    """Per day, the web sessions confirmed by a successful token service login call."""
    sink = _dedup_sink(output_dir, ["evnt_dt", "user_session_guid"], lambda b: token_sessions(b, None, None))
    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    _run(writer, available_now)


def challenge_events_stream(events: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> None:
    """Challenge events of every day, once per event key (replayed copies dropped)."""
    sink = _dedup_sink(output_dir, ["evnt_key"], lambda b: challenge_events(b, None).select(*CHALLENGE_COLUMNS))
    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    _run(writer, available_now)


def _newest(statuses: DataFrame) -> DataFrame:
    """The status event with the largest ``(evnt_ts, evnt_key)`` of each token."""
    return first_per_key(statuses, ["context_id"], [F.col("evnt_ts").desc(), F.col("evnt_key").desc()])


def token_status_stream(events: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> None:
    """Keep the latest login status of every checkout token from the event stream.

    Each batch adds its latest status per token in a folder of its own and
    touches no other, so a stopped write loses nothing and a replayed batch
    replaces only itself.  ``read_token_status`` takes the newest status.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        _newest(status_events(batch)).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    _run(events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir), available_now)


def read_token_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest stored status of every token."""
    return _newest(spark.read.parquet(output_dir)).select(*STATUS_COLUMNS)
