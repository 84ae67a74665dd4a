"""Streaming forms of the jobs: file streams with checkpointed restart.

Each job ``name(spark, root, out=None)`` reads its tables from ``root`` as file streams, runs
with a checkpoint under ``out``, and returns its result over all input committed so far. Calling
a job again with the same ``out`` resumes from the checkpoint: committed input is not read again,
and a replayed micro-batch overwrites its own folders.

No job drops a row for being late, however late it comes. Sums and extremes are stored per batch
and merged on reading. Jobs whose rules follow single rows (watermarks, early results, timers)
keep a log of marked rows (``streaming.logs``); their result is the table operator's over that
log, without the windows and timers that are still open.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_ms, ts_from_ms
from eventlens.operators import early, joins, lateness, timers
from eventlens.operators.parsing import parse_key_time
from eventlens.operators.text import running_word_count, tokenize, windowed_word_count, word_count
from eventlens.operators.transforms import threshold_alarm
from eventlens.operators.watermark import watermark_ms
from eventlens.operators.windows import window_bounds
from eventlens.plans.events import ASCENDING_MS, EVENT_SCHEMA
from eventlens.plans.readings import ALARM_SCHEMA, CLEAN_SCHEMA, CORE_SENSOR, is_valid
from eventlens.session import scratch_path
from eventlens.sources.sinks import table_exists
from eventlens.sources.tables import SCHEMAS, stream_table
from eventlens.streaming import keyed
from eventlens.streaming.logs import CHANNELS, action_log, arrival_hour, each_unseen, event_log, follow, follow_events, reading_log
from eventlens.streaming.runner import each_batch, latest_per_key, read_batches, run_stream, write_batch, write_changes


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def _publish(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a merged result as a table of its own, one row per key, and read it back."""
    path = f"{out}/{name}/version={uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- routing


def streaming_readings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Continuously validate, quarantine and deduplicate readings into the clean table."""
    out = _out(spark, out, "stream_ingest")

    def sink(batch: DataFrame, batch_id: int) -> None:
        clean = batch.where(is_valid()).withColumn("ts", ts_from_ms("ts_ms")).drop("ts_ms")
        write_batch(clean, f"{out}/clean", batch_id)
        write_batch(batch.where(~is_valid()), f"{out}/reject", batch_id)

    readings = stream_table(spark, root, "readings")
    run_stream(spark, readings.writeStream.foreachBatch(each_unseen(sink, out)), f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/clean", CLEAN_SCHEMA)


def streaming_freezing_alarm(
    spark: SparkSession, root: str, out: str | None = None, threshold: float = 32.0
) -> DataFrame:
    """Readings to a main sink and ids of freezing readings to an alarm sink, one read per batch."""
    out = _out(spark, out, "stream_alarm")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = threshold_alarm(batch, "temperature", threshold)
        write_batch(rows.select("reading_id", "sensor_id", "temperature", "is_alarm"), f"{out}/main", batch_id)
        write_batch(rows.where("is_alarm").select("sensor_id"), f"{out}/alarm", batch_id)

    readings = stream_table(spark, root, "readings")
    run_stream(spark, readings.writeStream.foreachBatch(each_unseen(sink, out)), f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/main", ALARM_SCHEMA)


def streaming_parse_event_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse a stream of raw lines; valid events to one sink, bad lines to a reject sink."""
    out = _out(spark, out, "stream_parse")
    parsed = parse_key_time(stream_table(spark, root, "event_lines"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = batch.where("valid").select("line_id", "channel", "key", ts_from_ms("ts_ms").alias("ts"), "received_ts")
        write_batch(events, f"{out}/events", batch_id)
        rejects = batch.where(~F.col("valid")).select("line_id", "channel", "received_ts", "line")
        write_batch(rejects, f"{out}/reject", batch_id)

    run_stream(spark, parsed.writeStream.foreachBatch(each_batch(sink)), f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/events", EVENT_SCHEMA)


# ---------------------------------------------------------------- aggregations


def streaming_word_count_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running word totals over a stream of lines; each batch appends the totals it changed.

    The result table is a changelog: the current total of a word is its row from the
    latest batch, so a batch costs its own size, never a rewrite of the table.
    """
    out = _out(spark, out, "stream_words")
    tokens = tokenize(stream_table(spark, root, "text_lines"), "value", token_col="word")
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_stream(
        spark,
        counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changes(b, f"{out}/totals", i)),
        f"{out}/_checkpoint",
    )
    return latest_per_key(spark, f"{out}/totals", "word STRING, n BIGINT", ["word"])


def streaming_word_running_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For every token that arrives, the count of its word so far, each occurrence once.

    Counts go to ``out``/counts with the micro-batch that brings the line. Lines of a micro-batch
    count by id. The totals of all words are stored after every batch, and the next one starts from
    them, so a restart goes on where the stream stopped and a replayed batch repeats its own counts.
    """
    out = _out(spark, out, "stream_running_words")
    totals = "word STRING, n BIGINT, batch BIGINT"

    def sink(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize(batch, "value", keep=["line_id"], token_col="word")
        before = read_batches(batch.sparkSession, f"{out}/totals", totals).where(F.col("batch") == batch_id - 1)
        before = before.select("word", F.col("n").alias("before"))
        counted = running_word_count(tokens, ["line_id", "pos"]).join(before, "word", "left")
        write_batch(counted.select("line_id", "pos", "word", (F.coalesce("before", F.lit(0)) + F.col("n")).alias("n")), f"{out}/counts", batch_id)
        added = before.withColumnRenamed("before", "n").unionByName(word_count(tokens))
        write_batch(added.groupBy("word").agg(F.sum("n").alias("n")), f"{out}/totals", batch_id)

    run_stream(spark, stream_table(spark, root, "text_lines").writeStream.foreachBatch(each_batch(sink)), f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/counts", "line_id BIGINT, pos INT, word STRING, n BIGINT")


def socket_windowed_word_count(
    spark: SparkSession, root: str, out: str | None = None, size: str = "5 seconds"
) -> DataFrame:
    """Count words per tumbling window of arrival time over a stream of lines.

    Every batch stores its own counts. Their sums are written to the table sink ``out``/windows,
    where each window appears once.
    """
    out = _out(spark, out, "stream_window_words")
    schema = "word STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT"

    def sink(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize(batch, "value", keep=["received_ts"], token_col="word")
        write_batch(windowed_word_count(tokens, "received_ts", size), f"{out}/counts", batch_id)

    run_stream(spark, stream_table(spark, root, "text_lines").writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    counts = read_batches(spark, f"{out}/counts", schema)
    return _publish(counts.groupBy("word", "window_start", "window_end").agg(F.sum("n").alias("n")), out, "windows")


def streaming_tumbling_avg(
    spark: SparkSession, root: str, out: str | None = None, size_ms: int = 5000
) -> DataFrame:
    """Per-sensor window means over a readings stream, each window once in a table sink.

    Every batch stores sums and counts of its new readings, so a reading of any age still
    reaches its window. The means go to ``out``/windows.
    """
    out = _out(spark, out, "stream_avg")
    group = ["sensor_id", "window_start_ms"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull())
        rows = rows.withColumn("window_start_ms", floor_ms("ts_ms", size_ms))
        sums = rows.groupBy(*group).agg(F.sum("temperature").alias("total"), F.count("temperature").alias("n"))
        write_batch(sums, f"{out}/sums", batch_id)

    readings = stream_table(spark, root, "readings").select("reading_id", "sensor_id", "ts_ms", "temperature", arrival_hour())
    run_stream(spark, readings.writeStream.foreachBatch(each_unseen(sink, out)), f"{out}/_checkpoint")
    sums = read_batches(spark, f"{out}/sums", "sensor_id STRING, window_start_ms BIGINT, total DOUBLE, n BIGINT")
    means = sums.groupBy(*group).agg(F.try_divide(F.sum("total"), F.sum("n")).alias("avg_temp"))
    means = means.withColumn("window_end_ms", F.col("window_start_ms") + size_ms)
    return _publish(means.select("sensor_id", "avg_temp", *window_bounds()), out, "windows")


def _slope_per_hour() -> Column:
    """Slope of the least-squares line through points known by their sums, from their first time and a near value."""
    n, x0, y0 = F.col("n"), F.col("first_ms"), F.col("low")
    x, y = F.col("x") - n * x0, F.col("y") - n * y0
    xx = F.col("xx") - 2 * x0 * F.col("x") + n * x0 * x0
    xy = F.col("xy") - x0 * F.col("y") - y0 * x
    x, y, xx, xy = (c.cast("double") for c in (x, y, xx, xy))
    return F.round(F.try_divide(n * xy - x * y, n * xx - x * x) * 3_600_000, 6)


def streaming_temp_trend(spark: SparkSession, root: str, out: str | None = None, size_ms: int = 600_000) -> DataFrame:
    """Each sensor's temperature trend per window, in degrees per hour, kept current on a live stream.

    The trend is the slope of the least-squares line through the window's readings. Every batch stores the
    sums that its new readings add, by day, and writes the trends it changes to the changelog
    ``out``/trends. A reading of any age corrects its window, and no earlier reading is read again. The sums are
    exact decimals, so neither order nor batches matter; temperatures beyond ±1e9 count as that.
    """
    out = _out(spark, out, "stream_trend")
    window = ["day", "sensor_id", "window_start_ms"]
    sums = {"n": "BIGINT", "x": "BIGINT", "xx": "BIGINT", "y": "DECIMAL(38,14)", "xy": "DECIMAL(38,14)", "first_ms": "BIGINT", "low": "DECIMAL(24,14)"}

    def sink(batch: DataFrame, batch_id: int) -> None:
        value = F.col("temperature")
        finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
        rows = batch.where(F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull() & finite)
        start = floor_ms("ts_ms", size_ms)
        points = rows.select(
            F.floor(start / 86_400_000).alias("day"), "sensor_id", start.alias("window_start_ms"), (F.col("ts_ms") - start).alias("x"),
            F.greatest(F.lit(-1e9), F.least(F.lit(1e9), value)).cast("decimal(24,14)").alias("y"),
        )
        added = points.groupBy(*window).agg(
            F.count("*").alias("n"), F.sum("x").alias("x"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum("y").alias("y"),
            F.sum(F.col("x").cast("decimal(10,0)") * F.col("y")).alias("xy"), F.min("x").alias("first_ms"), F.min("y").alias("low"),
        )
        added = added.select(*window, *(F.col(c).cast(kind).alias(c) for c, kind in sums.items())).persist()
        try:
            merged = added
            if table_exists(batch.sparkSession, f"{out}/sums"):
                days = [r.day for r in added.select("day").distinct().collect()]
                schema = ", ".join(f"{c} {kind}" for c, kind in {"sensor_id": "STRING", "window_start_ms": "BIGINT", **sums, "day": "BIGINT", "batch": "BIGINT"}.items())
                earlier = read_batches(batch.sparkSession, f"{out}/sums", schema).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
                touched = earlier.join(added.select(*window), window, "left_semi").select(added.columns)
                least = ("first_ms", "low")
                merged = touched.unionByName(added).groupBy(*window).agg(*((F.min(c) if c in least else F.sum(c)).cast(kind).alias(c) for c, kind in sums.items()))
            write_changes(merged.select("sensor_id", "window_start_ms", "n", _slope_per_hour().alias("trend")), f"{out}/trends", batch_id)
            added.write.mode("overwrite").partitionBy("day").parquet(f"{out}/sums/batch={batch_id}")
        finally:
            added.unpersist()

    readings = stream_table(spark, root, "readings").select("reading_id", "sensor_id", "ts_ms", "temperature", arrival_hour())
    run_stream(spark, readings.writeStream.foreachBatch(each_unseen(sink, out)), f"{out}/_checkpoint")
    trends = latest_per_key(spark, f"{out}/trends", "sensor_id STRING, window_start_ms BIGINT, n BIGINT, trend DOUBLE", ["sensor_id", "window_start_ms"])
    return trends.withColumn("window_end_ms", F.col("window_start_ms") + size_ms).select("sensor_id", *window_bounds(), "n", "trend")


def streaming_sensor_min_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each sensor's lowest temperature and distinct readings so far.

    Every batch appends what its new readings add; the state is merged on reading, so it is up
    to date after every batch.
    """
    out = _out(spark, out, "stream_min")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
        write_batch(rows.agg(F.min("temperature").alias("min_temp"), F.count("*").alias("n")), f"{out}/state", batch_id)

    readings = stream_table(spark, root, "readings").select("reading_id", "sensor_id", "temperature", arrival_hour())
    run_stream(spark, readings.writeStream.foreachBatch(each_unseen(sink, out)), f"{out}/_checkpoint")
    state = read_batches(spark, f"{out}/state", "sensor_id STRING, min_temp DOUBLE, n BIGINT")
    return state.groupBy("sensor_id").agg(F.min("min_temp").alias("min_temp"), F.sum("n").alias("n"))


# ---------------------------------------------------------------- event-time rules


def _greatest_ms(log: DataFrame, *earlier: str) -> int:
    """The greatest event time of a log, where its watermark stands but for the delay.

    ``earlier`` names columns with times met before the log's own rows.
    """
    greatest = log.agg(F.max(F.greatest("ts_ms", *earlier) if earlier else F.col("ts_ms"))).first()[0]
    return -(2**62) if greatest is None else greatest


def _closed(window_end_ms: str, watermark: int) -> Column:
    return F.col(window_end_ms) - 1 <= F.lit(watermark)


def _window_counts(spark: SparkSession, root: str, out: str, size_ms: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    """Write live window counts to ``out``/results as they arise, and return those written so far."""
    counts = keyed.window_counts(follow_events(spark, root, out), size_ms, delay_ms, lateness_ms)
    found = counts.select("key", *window_bounds(), "n", "is_update")
    with keyed.rocksdb(spark):
        run_stream(spark, found.writeStream.format("parquet").option("path", f"{out}/results"), f"{out}/_results_checkpoint")
    return read_batches(spark, f"{out}/results", "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, is_update BOOLEAN")


def streaming_event_window_count(
    spark: SparkSession, root: str, out: str | None = None, delay_ms: int = 5000, size_ms: int = 10_000
) -> DataFrame:
    """Events per key and window on a live stream, each window once, when it has closed."""
    return _window_counts(spark, root, _out(spark, out, "stream_event_windows"), size_ms, delay_ms, 0).drop("is_update")


def streaming_allowed_lateness(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    size_ms: int = 5000,
    delay_ms: int = 5000,
    lateness_ms: int = 5000,
) -> DataFrame:
    """The count of every window when it closes, then one marked update per tolerated late event.

    Each result goes to ``out``/results once, in the micro-batch that causes it.
    """
    return _window_counts(spark, root, _out(spark, out, "stream_lateness"), size_ms, delay_ms, lateness_ms)


def streaming_early_counts(
    spark: SparkSession, root: str, out: str | None = None, size_ms: int = 10_000
) -> DataFrame:
    """Counts of open windows at every second of the watermark, then finals of closed ones.

    Each count goes to ``out``/results once, with the micro-batch that moves the watermark. Windows
    still open are stored after every batch, and the next one goes on from them.
    """
    out = _out(spark, out, "stream_early")
    window = "key STRING, window_start_ms BIGINT, window_end_ms BIGINT, n BIGINT"

    def sink(log: DataFrame, batch_id: int) -> None:
        before = read_batches(log.sparkSession, f"{out}/open", f"{window}, batch BIGINT").where(F.col("batch") == batch_id - 1)
        found = early.early_counts_event_time(
            log, ["key"], "ts_ms", "max_before_ms", "line_id", size_ms, lag_ms=ASCENDING_MS, open_windows=before
        ).persist()
        is_open = F.col("is_final") & ~_closed("window_end_ms", _greatest_ms(log, "max_before_ms") - ASCENDING_MS)
        try:
            write_batch(found.where(is_open).select("key", "window_start_ms", "window_end_ms", "n"), f"{out}/open", batch_id)
            write_batch(found.where(~is_open).select("key", *window_bounds(), "tick_id", "n", "is_final"), f"{out}/results", batch_id)
        finally:
            found.unpersist()

    event_log(spark, root, out, sink)
    schema = "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, tick_id BIGINT, n BIGINT, is_final BOOLEAN"
    return read_batches(spark, f"{out}/results", schema)


def streaming_early_counts_clock(
    spark: SparkSession, root: str, out: str | None = None, sensor: str = CORE_SENSOR, size_ms: int = 10_000
) -> DataFrame:
    """One sensor's count per arrival-time window at every second gone by, then finals."""
    log = reading_log(spark, root, _out(spark, out, "stream_early_clock"), sensor)
    now = log.agg(F.max("ingest_ts")).first()[0]
    return early.early_counts_clock(log, ["sensor_id"], "ingest_ts", size_ms).where(F.col("emit_ts") <= F.lit(now))


def streaming_event_followups(
    spark: SparkSession, root: str, out: str | None = None, delay_ms: int = 10_000
) -> DataFrame:
    """Event-time follow-ups ``delay_ms`` after each event, once the watermark has passed them."""
    log = event_log(spark, root, _out(spark, out, "stream_event_followups"))
    fired = timers.followups(log, ["key"], "ts_ms", delay_ms).where(F.col("fire_ms") <= _greatest_ms(log) - ASCENDING_MS)
    return fired.select("key", ts_from_ms("fire_ms").alias("fire_ts"))


def streaming_arrival_followups(
    spark: SparkSession, root: str, out: str | None = None, delay_ms: int = 10_000
) -> DataFrame:
    """Follow-ups ``delay_ms`` after each event arrived, once that time has come."""
    log = event_log(spark, root, _out(spark, out, "stream_arrival_followups"))
    arrivals = log.withColumn("arrival_us", F.unix_micros("received_ts"))
    now = arrivals.agg(F.coalesce(F.max("arrival_us"), F.lit(0))).first()[0]
    fired = timers.followups(arrivals, ["key"], "arrival_us", delay_ms * 1000).where(F.col("fire_ms") <= now)
    return fired.select("key", F.timestamp_micros("fire_ms").alias("fire_ts"))


def streaming_union_watermark(
    spark: SparkSession, root: str, out: str | None = None, feeds: tuple[str, str] = ("sec-a", "sec-b")
) -> DataFrame:
    """The watermark each row sees on a live union of two channel feeds: the lesser of theirs."""
    out = _out(spark, out, "stream_union_wm")

    def sink(log: DataFrame, batch_id: int) -> None:
        own = [F.col(f"before_{CHANNELS.index(feed)}") for feed in feeds]
        both = F.when(own[0].isNotNull() & own[1].isNotNull(), F.least(*own) - ASCENDING_MS)
        rows = log.where(F.col("channel").isin(*feeds)).select("line_id", "channel", "key", ts_from_ms(both).alias("watermark"))
        write_batch(rows, f"{out}/watermarks", batch_id)

    event_log(spark, root, out, sink)
    return read_batches(spark, f"{out}/watermarks", "line_id BIGINT, channel STRING, key STRING, watermark TIMESTAMP")


def streaming_late_row_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag events behind the ascending watermark of their arrival; they also go to ``out``/late.

    Both outputs grow with every micro-batch.
    """
    out = _out(spark, out, "stream_late_rows")

    def sink(log: DataFrame, batch_id: int) -> None:
        late = lateness.behind_watermark("ts_ms", "wm").alias("is_late")
        rows = log.withColumn("wm", watermark_ms("max_before_ms", ASCENDING_MS)).select("line_id", "key", ts_from_ms("ts_ms").alias("ts"), late)
        write_batch(rows, f"{out}/main", batch_id)
        write_batch(rows.where("is_late").drop("is_late"), f"{out}/late", batch_id)

    event_log(spark, root, out, sink)
    return read_batches(spark, f"{out}/main", "line_id BIGINT, key STRING, ts TIMESTAMP, is_late BOOLEAN")


def streaming_late_window_split(
    spark: SparkSession, root: str, out: str | None = None, size_ms: int = 10_000
) -> DataFrame:
    """Count events per window on a live stream; events of closed windows go to ``out``/late.

    Every micro-batch stores its late events and what it adds to the windows that are open.
    """
    out = _out(spark, out, "stream_late_windows")
    window = ["key", "window_start_ms", "window_end_ms"]

    def sink(log: DataFrame, batch_id: int) -> None:
        marked = log.withColumn("wm", watermark_ms("max_before_ms", ASCENDING_MS))
        ended = marked.withColumn("window_end_ms", floor_ms("ts_ms", size_ms) + size_ms)
        late = ended.where(lateness.window_closed("window_end_ms", "wm"))
        write_batch(late.select("line_id", "key", ts_from_ms("ts_ms").alias("ts")), f"{out}/late", batch_id)
        write_batch(lateness.watermarked_window_count(marked, ["key"], "ts_ms", "wm", size_ms), f"{out}/counts", batch_id)

    event_log(spark, root, out, sink)
    counts = read_batches(spark, f"{out}/counts", "key STRING, window_start_ms BIGINT, window_end_ms BIGINT, n BIGINT")
    return counts.groupBy(*window).agg(F.sum("n").alias("n")).select("key", *window_bounds(), "n")


# ---------------------------------------------------------------- timers


def streaming_rising_alert(
    spark: SparkSession, root: str, out: str | None = None, hold_ms: int = 1000, delay: str = "1 minute"
) -> DataFrame:
    """Rising-temperature alerts on a live readings stream, up to the newest event time.

    Alerts go to ``out``/alerts as soon as the watermark, ``delay`` behind the newest reading, has
    passed them. The result is the corrected list: it applies everything received in event-time
    order, so that a reading of any age corrects the alerts it belongs to.
    """
    out = _out(spark, out, "stream_rising")
    alerts = keyed.rising_alerts(stream_table(spark, root, "readings"), hold_ms, delay)
    found = alerts.select("sensor_id", ts_from_ms("alert_ms").alias("alert_ts")).writeStream
    with keyed.rocksdb(spark):
        run_stream(spark, found.format("parquet").option("path", f"{out}/alerts"), f"{out}/_alerts_checkpoint")
    log = reading_log(spark, root, out)
    log = log.where(F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull())
    alerts = timers.rising_alerts(log, "sensor_id", "ts_ms", "temperature", "reading_id", hold_ms)
    due = alerts.where(F.col("alert_ms") <= _greatest_ms(log))
    return due.select("sensor_id", ts_from_ms("alert_ms").alias("alert_ts"))


def _periodic(log: DataFrame, period_ms: int) -> DataFrame:
    arrivals = log.withColumn("arrival_us", F.unix_micros("ingest_ts"))
    fired = timers.periodic_counts(arrivals, "sensor_id", "arrival_us", "reading_id", period_ms * 1000)
    return fired.select("sensor_id", F.timestamp_micros("fire_ms").alias("fire_ts"), "n")


def streaming_periodic_count(
    spark: SparkSession, root: str, out: str | None = None, sensor: str = CORE_SENSOR, period_ms: int = 10_000
) -> DataFrame:
    """One sensor's retained reading count ``period_ms`` after each arming reading, as far as
    the arrival clock has come."""
    log = reading_log(spark, root, _out(spark, out, "stream_periodic"), sensor)
    now = log.agg(F.max("ingest_ts")).first()[0]
    return _periodic(log, period_ms).where(F.col("fire_ts") <= F.lit(now))


def periodic_count_resumable(
    spark: SparkSession, root: str, out: str | None = None, sensor: str = CORE_SENSOR, period_ms: int = 10_000, every: str = "10 seconds"
) -> DataFrame:
    """Checkpointed periodic count of one sensor; the end of the input fires the last timer.

    The retained readings are the job's state, committed ``every`` 10 seconds. A stop and a restart
    change nothing, since the firings follow from them.
    """
    return _periodic(reading_log(spark, root, _out(spark, out, "periodic_resumable"), sensor, every), period_ms)


# ---------------------------------------------------------------- gate


def streaming_timed_gate(
    spark: SparkSession, root: str, out: str | None = None, delay: str = "1 minute", memory_ms: int = 86_400_000
) -> DataFrame:
    """Gate a live readings stream by a live command stream, per sensor (see ``joins.timed_gate``).

    Readings that pass go to ``out``/passed once the watermark, ``delay`` behind the newest reading, has
    passed them, or at once if they come later. Those more than ``memory_ms`` behind it do not go there.
    The result is the corrected list: it applies commands and readings of any age.
    """
    out = _out(spark, out, "stream_gate")
    readings = reading_log(spark, root, f"{out}/readings")
    passed = keyed.timed_gate(
        follow(spark, f"{out}/readings", SCHEMAS["readings"]), stream_table(spark, root, "gate_commands"), delay, memory_ms
    )
    found = passed.select("reading_id", "sensor_id", ts_from_ms("ts_ms").alias("ts"), "temperature")
    with keyed.rocksdb(spark):
        run_stream(spark, found.writeStream.format("parquet").option("path", f"{out}/passed"), f"{out}/_passed_checkpoint")
    commands = stream_table(spark, root, "gate_commands").writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{out}/commands/rows", batch_id)
    )
    run_stream(spark, commands, f"{out}/commands/_checkpoint")
    passed = joins.timed_gate(
        readings.where(F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull()),
        read_batches(spark, f"{out}/commands/rows", SCHEMAS["gate_commands"]),
        "sensor_id", "ts_ms", "reading_id", "ts_ms", "duration_ms", "command_id",
    )
    return passed.select("reading_id", "sensor_id", ts_from_ms("ts_ms").alias("ts"), "temperature")


# ---------------------------------------------------------------- joins


DELAY = "1 minute"
"""How far the watermark of the joins trails the newest action."""


def _side(actions: DataFrame, action: str) -> DataFrame:
    return actions.where((F.col("action") == F.lit(action)) & F.col("ts_ms").isNotNull()).select(
        F.col("user_id").alias(f"{action}_user"),
        F.col("action_id").alias(f"{action}_id"),
        ts_from_ms("ts_ms").alias(f"{action}_ts"),
    )


def _join_actions(
    spark: SparkSession,
    root: str,
    out: str,
    schema: str,
    live: Callable[[DataFrame, DataFrame], DataFrame],
    stored: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Pairs of clicks and browses: ``live`` joins the streams, ``stored`` joins tables.

    The stream join drops rows behind its watermark. Those are joined with all stored actions on
    reading, and the pairs that the stream join lacks are added.
    """
    actions = stream_table(spark, root, "user_actions")
    clicks, browses = (
        _side(actions, a).withWatermark(f"{a}_ts", DELAY).dropDuplicatesWithinWatermark([f"{a}_id"]) for a in ("click", "browse")
    )
    pairs = live(clicks, browses).writeStream.outputMode("append").format("parquet").option("path", f"{out}/pairs")
    run_stream(spark, pairs, f"{out}/_checkpoint")
    found = spark.read.schema(schema).parquet(f"{out}/pairs")
    log, late = action_log(spark, root, f"{out}/actions", DELAY)
    if late.isEmpty():
        return found
    log, late = log.dropDuplicates(["action_id"]), late.dropDuplicates(["action_id"])
    missed = stored(_side(late, "click"), _side(log, "browse")).unionByName(stored(_side(log, "click"), _side(late, "browse")))
    ids = ["click_id", "browse_id"]
    return found.unionByName(missed.dropDuplicates(ids).join(found.select(ids), ids, "left_anti"))


def streaming_interval_join(
    spark: SparkSession, root: str, out: str | None = None, lookback: str = "10 minutes"
) -> DataFrame:
    """Stream-stream join of clicks to the same user's browses of the preceding interval.

    Watermarks on both sides and the time-range condition let Spark drop browse state
    once no future click can match it. Pairs of later rows are added on reading.
    """
    lookback_ms = spark.sql(f"SELECT unix_millis(timestamp_seconds(0) + INTERVAL {lookback})").first()[0]
    columns = [F.col("click_user").alias("user_id"), "click_id", "browse_id", "click_ts", "browse_ts"]

    def live(clicks: DataFrame, browses: DataFrame) -> DataFrame:
        near = f"click_user = browse_user AND browse_ts >= click_ts - INTERVAL {lookback} AND browse_ts <= click_ts"
        return clicks.join(browses, F.expr(near), "inner").select(columns)

    def stored(clicks: DataFrame, browses: DataFrame) -> DataFrame:
        clicks = clicks.withColumn("click_ms", F.unix_millis("click_ts"))
        browses = browses.withColumn("browse_ms", F.unix_millis("browse_ts")).withColumnRenamed("browse_user", "click_user")
        return joins.interval_join(clicks, browses, ["click_user"], "click_ms", "browse_ms", -lookback_ms, 0).select(columns)

    schema = "user_id STRING, click_id BIGINT, browse_id BIGINT, click_ts TIMESTAMP, browse_ts TIMESTAMP"
    return _join_actions(spark, root, _out(spark, out, "stream_interval_join"), schema, live, stored)


def streaming_window_join(
    spark: SparkSession, root: str, out: str | None = None, size: str = "10 seconds"
) -> DataFrame:
    """Stream-stream join of clicks and browses by user within tumbling event-time windows.

    Pairs of rows behind the watermark are added on reading.
    """

    def pairs(clicks: DataFrame, browses: DataFrame) -> DataFrame:
        clicks = clicks.withColumn("click_w", F.window("click_ts", size))
        browses = browses.withColumn("browse_w", F.window("browse_ts", size))
        return clicks.join(browses, F.expr("click_user = browse_user AND click_w = browse_w"), "inner").select(
            F.col("click_user").alias("user_id"), F.col("click_w.start").alias("window_start"), "click_id", "browse_id"
        )

    schema = "user_id STRING, window_start TIMESTAMP, click_id BIGINT, browse_id BIGINT"
    return _join_actions(spark, root, _out(spark, out, "stream_window_join"), schema, pairs, pairs)


# Jobs of this module that take (spark, root).
JOBS = (
    "streaming_readings_ingest",
    "streaming_freezing_alarm",
    "streaming_parse_event_lines",
    "streaming_word_count_totals",
    "streaming_word_running_count",
    "streaming_tumbling_avg",
    "streaming_temp_trend",
    "streaming_sensor_min_state",
    "streaming_event_window_count",
    "streaming_allowed_lateness",
    "streaming_early_counts",
    "streaming_early_counts_clock",
    "streaming_event_followups",
    "streaming_arrival_followups",
    "streaming_interval_join",
    "streaming_window_join",
    "streaming_union_watermark",
    "streaming_late_row_split",
    "streaming_late_window_split",
    "streaming_rising_alert",
    "streaming_periodic_count",
    "streaming_timed_gate",
    "periodic_count_resumable",
    "socket_windowed_word_count",
)
