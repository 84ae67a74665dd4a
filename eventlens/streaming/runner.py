"""Running streaming jobs to completion and reading their sinks back.

A job here is a Structured Streaming query over a file source. ``run_stream`` starts it
with ``Trigger.AvailableNow`` (process everything present, then stop), waits, and
surfaces failures; a session setting switches it to a live processing-time trigger.
Re-running with the same checkpoint location resumes where the previous run stopped:
files already committed in the checkpoint are not read again.

Sinks written from ``foreachBatch`` put every micro-batch in its own ``batch=<id>``
folder and overwrite it, so a batch replayed after a failure replaces its own output
instead of duplicating it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.sources.sinks import move, table_exists

LIVE_TRIGGER_CONF = "eventlens.streaming.triggerInterval"


def run_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    By default the query processes all available input (``Trigger.AvailableNow``) and this
    call waits until it stops. When the session sets ``eventlens.streaming.triggerInterval``
    (for example ``"10 seconds"``), the query instead runs live with that processing-time
    trigger and the call returns at once; every trigger commits a checkpoint. A job's
    returned table is then a snapshot of its sink at that moment; read the sink again
    (for example with ``latest_per_key``) to see later batches.
    """
    interval = spark.conf.get(LIVE_TRIGGER_CONF, None)
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval).start()
    if every:
        query = writer.trigger(processingTime=every).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows for one sink; replays overwrite the same folder."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def write_batch_once(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a folder that another stream follows.

    The folder appears complete, and a replay leaves it as it is, so the other stream reads every
    row once.
    """
    spark, final = batch.sparkSession, f"{path}/batch={batch_id}"
    if table_exists(spark, final):
        return
    pending = f"{path}/_pending-{uuid.uuid4().hex}"
    batch.write.parquet(pending)
    move(spark, pending, final)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns ``schema`` of all micro-batch folders of a ``write_batch`` sink.

    A column ``batch`` in it gives each row's batch. A sink that got nothing yet is empty.
    """
    empty = spark.createDataFrame([], schema)
    if not table_exists(spark, path):
        return empty
    return spark.read.schema(schema).parquet(path).select(*empty.columns)


def write_changes(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's changed rows to a changelog table, tagged with the batch id.

    Cost is proportional to the batch, not to the table; replays overwrite their folder.
    """
    write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, batch_id)


def latest_per_key(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Current state of a changelog table: per key, the row of the latest batch.

    Readers pay one aggregation; writers never rewrite earlier batches.
    """
    changes = read_batches(spark, path, f"{schema}, batch_id BIGINT")
    value_cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("__row")
    )
    return latest.select(*keys, "__row.*")


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run ``fn`` on a persisted micro-batch, so several sinks share one read of it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run
