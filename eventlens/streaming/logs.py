"""Append-only logs that streaming jobs keep, so that no late or repeated row is lost.

A micro-batch sees its own rows only. What a rule needs from earlier batches is stored beside
the results, one folder per batch: the ids already seen, by arrival hour, and the greatest event
time so far, per channel. A batch replayed after a failure reads what earlier batches stored and
overwrites its own folders, so its results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.parsing import parse_key_time
from eventlens.operators.scan import Scan, prefix_scan
from eventlens.sources.sinks import make_folder, table_exists
from eventlens.sources.tables import SCHEMAS, stream_table
from eventlens.streaming.runner import read_batches, run_stream, write_batch, write_batch_once

CHANNELS = ("sec-a", "sec-b", "ms-a")
MARKED_SCHEMA = (
    "line_id BIGINT, channel STRING, key STRING, ts_ms BIGINT, received_ts TIMESTAMP, max_before_ms BIGINT, "
    + ", ".join(f"before_{i} BIGINT" for i in range(len(CHANNELS)))
)


def arrival_hour(time_col: str = "ingest_ts") -> Column:
    """Hours from the epoch to a row's arrival, by which ids already seen are kept."""
    return F.floor(F.unix_micros(time_col) / F.lit(3_600_000_000)).alias("arrival_hour")


def each_unseen(
    fn: Callable[[DataFrame, int], None], out: str, id_col: str = "reading_id", time_col: str = "ingest_ts"
) -> Callable[[DataFrame, int], None]:
    """Run ``fn`` on the rows of a micro-batch whose id no earlier batch had, each id once.

    Copies of a row share its arrival time, so only ids of the batch's own arrival hours are
    read back, and of those only the range that the batch's ids span. Ids are never forgotten: a
    copy may come at any time. A stream that carries ``arrival_hour`` needs no ``time_col``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Repeats are rare, so removing them before the exchange too would only sort the rows twice.
        rows = batch.repartition(id_col).dropDuplicates([id_col])
        if "arrival_hour" not in batch.columns:
            rows = rows.withColumn("arrival_hour", arrival_hour(time_col))
        rows = rows.persist()
        fresh = rows
        if table_exists(spark, f"{out}/seen"):
            span = rows.agg(F.collect_set("arrival_hour").alias("hours"), F.min(id_col).alias("low"), F.max(id_col).alias("high")).first()
            seen = read_batches(spark, f"{out}/seen", f"{id_col} BIGINT, arrival_hour BIGINT, batch BIGINT")
            seen = seen.where((F.col("batch") < batch_id) & F.col("arrival_hour").isin(span.hours) & F.col(id_col).between(span.low, span.high))
            seen = seen.select(F.col(id_col).alias("seen_id"), F.col("arrival_hour").alias("seen_hour"))
            # The id alone is the join's key: the rows lie by it already, and would be moved again for a second one.
            same_hour = F.abs(F.col("arrival_hour") - F.col("seen_hour")) < 1
            fresh = rows.join(seen, (F.col(id_col) == F.col("seen_id")) & same_hour, "left_anti").persist()
        try:
            fn(fresh.select(*batch.columns), batch_id)
            ids = fresh.select(id_col, "arrival_hour")
            ids.write.mode("overwrite").partitionBy("arrival_hour").parquet(f"{out}/seen/batch={batch_id}")
        finally:
            fresh.unpersist()
            rows.unpersist()

    return run


def reading_log(spark: SparkSession, root: str, out: str, sensor: str | None = None, every: str | None = None) -> DataFrame:
    """Bring the log of distinct readings under ``out`` up to date and return it.

    ``every`` is the interval of its checkpoints (see ``run_stream``).
    """
    rows = stream_table(spark, root, "readings")
    if sensor is not None:
        rows = rows.where(F.col("sensor_id") == F.lit(sensor))
    sink = each_unseen(lambda batch, batch_id: write_batch_once(batch, f"{out}/rows", batch_id), out)
    run_stream(spark, rows.writeStream.foreachBatch(sink), f"{out}/_checkpoint", every)
    return read_batches(spark, f"{out}/rows", SCHEMAS["readings"])


def event_log(spark: SparkSession, root: str, out: str, sink: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Bring the log of valid event lines under ``out`` up to date and return it.

    Each line carries ``max_before_ms``, the greatest event time among all lines that arrived
    before it, in its batch or an earlier one, and the same per channel (``before_0``, ...). A
    ``sink`` gets every micro-batch of the log as it comes.
    """

    def mark(batch: DataFrame, batch_id: int) -> None:
        events = parse_key_time(batch).where("valid").select("line_id", "channel", "key", "ts_ms", "received_ts")
        of = [F.when(F.col("channel") == name, F.col("ts_ms")) for name in CHANNELS]
        names = [f"before_{i}" for i in range(len(CHANNELS))]
        stored = read_batches(batch.sparkSession, f"{out}/greatest", ", ".join(f"{n} BIGINT" for n in [*names, "batch"]))
        greatest = stored.where(F.col("batch") < batch_id).agg(*(F.max(n) for n in names)).first()
        marked = prefix_scan(events, ["received_ts", "line_id"], [Scan(n, "max", c) for n, c in zip(names, of)])
        earlier = {n: F.greatest(F.col(n), F.lit(g).cast("bigint")) for n, g in zip(names, greatest)}
        marked = marked.withColumns(earlier).withColumn("max_before_ms", F.greatest(*names)).persist()
        try:
            if sink is not None:
                sink(marked, batch_id)
            write_batch_once(marked, f"{out}/rows", batch_id)
            write_batch(marked.agg(*(F.max(c).alias(n) for n, c in zip(names, of))), f"{out}/greatest", batch_id)
        finally:
            marked.unpersist()

    run_stream(spark, stream_table(spark, root, "event_lines").writeStream.foreachBatch(mark), f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/rows", MARKED_SCHEMA)


def follow(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Read the log under ``out`` as a stream: each of its rows once, as its micro-batch is stored."""
    make_folder(spark, f"{out}/rows")
    return spark.readStream.schema(f"{schema}, batch BIGINT").parquet(f"{out}/rows")


def follow_events(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Keep the log of ``event_log`` up to date and read it as a stream."""
    event_log(spark, root, out)
    return follow(spark, out, MARKED_SCHEMA)


def action_log(spark: SparkSession, root: str, out: str, delay: str) -> tuple[DataFrame, DataFrame]:
    """Bring the log of clicks and browses under ``out`` up to date; return it and its late rows.

    A row is late if a file that may have been read before its own holds an action newer by
    ``delay`` or more. However a stream cuts the files into micro-batches, it drops no others.
    """
    rows = stream_table(spark, root, "user_actions").where(F.col("action").isin("click", "browse") & F.col("ts_ms").isNotNull())
    rows = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("written"))
    run_stream(spark, rows.writeStream.foreachBatch(lambda b, i: write_batch(b, f"{out}/rows", i)), f"{out}/_checkpoint")
    log = read_batches(spark, f"{out}/rows", f"{SCHEMAS['user_actions']}, file STRING, written TIMESTAMP, batch BIGINT")
    files = log.groupBy("batch", "file", "written").agg(F.min("ts_ms").alias("oldest"), F.max("ts_ms").alias("newest"))
    # Files written at the same moment may be read in any order, so each counts as before the others.
    orders = [Window.orderBy("written", name).rowsBetween(Window.unboundedPreceding, -1) for name in (F.asc("file"), F.desc("file"))]
    orders.append(Window.orderBy("batch").rangeBetween(Window.unboundedPreceding, -1))
    before = F.greatest(*(F.max("newest").over(order) for order in orders))
    limit = F.unix_millis(F.timestamp_millis(before) - F.expr(f"INTERVAL {delay}"))
    behind = files.select("batch", "file", "oldest", limit.alias("limit")).where(F.col("oldest") <= F.col("limit"))
    late = log.join(behind, ["batch", "file"]).where(F.col("ts_ms") <= F.col("limit"))
    return log, late.select(log.columns)
