"""Jobs over the raw ``event_lines`` table: parsing, watermarks, lateness, early results.

Valid lines become keyed events (``key``, ``ts_ms``) in arrival order
``(received_ts, line_id)``. Watermarks are shared by all keys and channels: a line sees
the greatest event time among valid lines that arrived strictly before it, minus a delay
(one millisecond for an ascending-time watermark), and null for the first line. All
watermark jobs share one distributed prefix scan (``operators.watermark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import ts_from_ms
from eventlens.operators import early as early_ops
from eventlens.operators import lateness
from eventlens.operators.parsing import parse_key_time
from eventlens.operators.timers import followups
from eventlens.operators.transforms import tag_route
from eventlens.operators.watermark import arrival_max_before, union_watermark, watermark_ms
from eventlens.operators.windows import with_tumbling_window, window_bounds
from eventlens.session import scratch_path
from eventlens.sources.sinks import read_route, upsert, write_routed
from eventlens.sources.tables import read_table

ARRIVAL = ["received_ts", "line_id"]
ASCENDING_MS = 1
EVENT_SCHEMA = "line_id BIGINT, channel STRING, key STRING, ts TIMESTAMP, received_ts TIMESTAMP"


def tagged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with its parse: ``key``, ``ts_ms`` and ``valid``."""
    return parse_key_time(read_table(spark, root, "event_lines"))


def events(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines as keyed events: ``line_id, channel, key, ts_ms, received_ts``."""
    return tagged_lines(spark, root).where("valid").select("line_id", "channel", "key", "ts_ms", "received_ts")


def events_with_max_before(spark: SparkSession, root: str) -> DataFrame:
    """Keyed events with ``max_before_ms``: greatest event time of earlier arrivals."""
    return arrival_max_before(events(spark, root), "ts_ms", ARRIVAL)


def parse_event_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse lines into keyed events and route malformed lines to a reject output.

    One job writes ``<out>/output=events`` and ``<out>/output=reject`` (the bad lines
    unchanged); the parsed events are returned.
    """
    out = out or scratch_path(spark, "parse_event_lines")
    tagged = tag_route(
        tagged_lines(spark, root).withColumn("ts", ts_from_ms("ts_ms")),
        {"events": F.col("valid"), "reject": ~F.col("valid")},
    )
    write_routed(tagged, out)
    return read_route(spark, out, "events", EVENT_SCHEMA)


def rejected_event_lines(spark: SparkSession, out: str) -> DataFrame:
    """The reject output written by ``parse_event_lines``."""
    return read_route(spark, out, "reject", "line_id BIGINT, channel STRING, received_ts TIMESTAMP, line STRING")


def event_lines_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: lines, valid lines and rejected lines."""
    return tagged_lines(spark, root).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("valid").alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_bad"),
    )


def _watermark_per_row(spark: SparkSession, root: str, delay_ms: int) -> DataFrame:
    return events_with_max_before(spark, root).select(
        "line_id",
        "key",
        ts_from_ms("ts_ms").alias("ts"),
        ts_from_ms(watermark_ms("max_before_ms", delay_ms)).alias("watermark"),
    )


def bounded_watermark_per_row(spark: SparkSession, root: str, delay_ms: int = 5000) -> DataFrame:
    """The watermark each event sees on arrival under bounded out-of-orderness."""
    return _watermark_per_row(spark, root, delay_ms)


def ascending_watermark_per_row(spark: SparkSession, root: str) -> DataFrame:
    """The watermark each event sees when time is declared ascending (delay 1 ms)."""
    return _watermark_per_row(spark, root, ASCENDING_MS)


def union_watermark_per_row(
    spark: SparkSession, root: str, feeds: tuple[str, str] = ("sec-a", "sec-b")
) -> DataFrame:
    """Watermark of the union of two channel feeds: the lesser of their own watermarks."""
    rows = events(spark, root).where(F.col("channel").isin(*feeds))
    marked = union_watermark(rows, "channel", feeds, "ts_ms", ARRIVAL, delay_ms=ASCENDING_MS)
    return marked.select("line_id", "channel", "key", ts_from_ms("watermark_ms").alias("watermark"))


def _window_counts(spark: SparkSession, root: str, delay_ms: int, size_ms: int) -> DataFrame:
    marked = events_with_max_before(spark, root).withColumn("wm", watermark_ms("max_before_ms", delay_ms))
    counts = lateness.watermarked_window_count(marked, ["key"], "ts_ms", "wm", size_ms)
    return counts.select("key", *window_bounds(), "n")


def event_time_window_count(
    spark: SparkSession, root: str, delay_ms: int = 5000, size_ms: int = 10_000
) -> DataFrame:
    """Events per key and window under a bounded watermark; rows of closed windows drop."""
    return _window_counts(spark, root, delay_ms, size_ms)


def custom_watermark_window_count(
    spark: SparkSession, root: str, delay_ms: int = 10_000, size_ms: int = 10_000
) -> DataFrame:
    """The same count under a hand-written watermark trailing the greatest time by 10 s."""
    return _window_counts(spark, root, delay_ms, size_ms)


def late_row_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag events behind the ascending watermark; late rows also go to a side output.

    One job writes ``<out>/output=main`` (on-time rows) and ``<out>/output=late``; all rows
    with ``is_late`` are returned.
    """
    out = out or scratch_path(spark, "late_row_split")
    marked = events_with_max_before(spark, root).withColumn("wm", watermark_ms("max_before_ms", ASCENDING_MS))
    rows = marked.select(
        "line_id", "key", ts_from_ms("ts_ms").alias("ts"),
        lateness.behind_watermark("ts_ms", "wm").alias("is_late"),
    )
    write_routed(tag_route(rows, {"main": ~F.col("is_late"), "late": F.col("is_late")}), out)
    schema = "line_id BIGINT, key STRING, ts TIMESTAMP, is_late BOOLEAN"
    return read_route(spark, out, "main", schema).unionByName(read_route(spark, out, "late", schema))


def late_window_split(
    spark: SparkSession, root: str, out: str | None = None, size_ms: int = 10_000
) -> DataFrame:
    """Count events per key and window; divert events of closed windows to a side output.

    The late events are written unchanged to ``<out>/late``; the window counts of the
    remaining events to ``<out>/counts`` and returned.
    """
    out = out or scratch_path(spark, "late_window_split")
    marked = events_with_max_before(spark, root).withColumn("wm", watermark_ms("max_before_ms", ASCENDING_MS))
    flagged = with_tumbling_window(marked, "ts_ms", size_ms).withColumn(
        "is_late", lateness.window_closed("window_end_ms", "wm")
    ).withColumn("ts", ts_from_ms("ts_ms")).persist()
    try:
        flagged.where("is_late").select("line_id", "key", "ts").write.mode("overwrite").parquet(f"{out}/late")
        counts = (
            flagged.where(~F.col("is_late"))
            .groupBy("key", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("key", *window_bounds(), "n")
        )
        counts.write.mode("overwrite").parquet(f"{out}/counts")
    finally:
        flagged.unpersist()
    return spark.read.parquet(f"{out}/counts")


def lateness_report_per_key(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Per key: events, events behind the watermark, events in already closed windows."""
    marked = events_with_max_before(spark, root).withColumn("wm", watermark_ms("max_before_ms", ASCENDING_MS))
    flagged = with_tumbling_window(marked, "ts_ms", size_ms)
    return flagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lateness.behind_watermark("ts_ms", "wm")).alias("n_behind"),
        F.count_if(lateness.window_closed("window_end_ms", "wm")).alias("n_closed"),
    )


def _allowed_lateness(spark: SparkSession, root: str, size_ms: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    marked = events_with_max_before(spark, root).withColumn("wm", watermark_ms("max_before_ms", delay_ms))
    return lateness.allowed_lateness_results(marked, ["key"], "ts_ms", "wm", ARRIVAL, size_ms, lateness_ms)


def allowed_lateness_counts(
    spark: SparkSession, root: str, size_ms: int = 5000, delay_ms: int = 5000, lateness_ms: int = 5000
) -> DataFrame:
    """First window counts at close, then one marked update per tolerated late event."""
    res = _allowed_lateness(spark, root, size_ms, delay_ms, lateness_ms)
    return res.select("key", *window_bounds(), "n", "is_update")


def window_count_upsert(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    size_ms: int = 5000,
    delay_ms: int = 5000,
    lateness_ms: int = 5000,
) -> DataFrame:
    """Upsert first results and late corrections into a per-key window-count table.

    First results are merged first, then the updates; per key and window the result with
    the greatest count wins, so replaying results leaves the table unchanged.
    """
    out = out or scratch_path(spark, "window_count_upsert")
    res = _allowed_lateness(spark, root, size_ms, delay_ms, lateness_ms).persist()
    group = ["key", "window_start_ms", "window_end_ms"]
    try:
        upsert(spark, res.where(~F.col("is_update")).select(*group, "n"), out, group, ["n"])
        final = upsert(spark, res.where("is_update").select(*group, "n"), out, group, ["n"])
    finally:
        res.unpersist()
    return final.select("key", *window_bounds(), "n")


def early_counts_event_time(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Running counts of open windows at every whole-second watermark step, then finals."""
    res = early_ops.early_counts_event_time(
        events_with_max_before(spark, root), ["key"], "ts_ms", "max_before_ms", "line_id", size_ms
    )
    return res.select("key", *window_bounds(), "tick_id", "n", "is_final")


def event_followups(spark: SparkSession, root: str, delay_ms: int = 10_000) -> DataFrame:
    """One follow-up per key and instant, ``delay_ms`` of event time after each event.

    Every timer eventually fires (the end of the table advances the watermark past all of
    them), so the follow-ups are exactly the distinct (key, time + delay).
    """
    return followups(events(spark, root), ["key"], "ts_ms", delay_ms).select(
        "key", ts_from_ms("fire_ms").alias("fire_ts")
    )


def arrival_followups(spark: SparkSession, root: str, delay_ms: int = 10_000) -> DataFrame:
    """One follow-up per key and instant, ``delay_ms`` of arrival time after each arrival."""
    rows = events(spark, root).withColumn("arrival_us", F.unix_micros("received_ts"))
    return followups(rows, ["key"], "arrival_us", delay_ms * 1000).select(
        "key", F.timestamp_micros("fire_ms").alias("fire_ts")
    )


def late_event_lag_histogram(spark: SparkSession, root: str, delay_ms: int = ASCENDING_MS) -> DataFrame:
    """Per channel, how far late events trailed the watermark, in power-of-two buckets.

    A row is late when its time is behind its arrival watermark (greatest earlier time
    minus ``delay_ms``); its lag is ``watermark - time`` in milliseconds. Bucket ``b``
    holds lags in ``[2^b, 2^(b+1))``. The histogram tells how large a watermark delay would
    have to be to accept a given share of the late rows.
    Columns: ``channel``, ``lag_bucket``, ``lag_from_ms``, ``lag_to_ms``, ``n``, ``max_lag_ms``.
    """
    marked = events_with_max_before(spark, root).withColumn("wm", watermark_ms("max_before_ms", delay_ms))
    lag = F.col("wm") - F.col("ts_ms")
    late = marked.where(lateness.behind_watermark("ts_ms", "wm")).withColumn("lag", lag)
    bucket = F.floor(F.log2(F.col("lag").cast("double"))).cast("int")
    return (
        late.groupBy("channel", bucket.alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("lag").alias("max_lag_ms"))
        .select(
            "channel",
            "lag_bucket",
            F.expr("shiftleft(CAST(1 AS BIGINT), lag_bucket)").alias("lag_from_ms"),
            F.expr("shiftleft(CAST(1 AS BIGINT), lag_bucket + 1)").alias("lag_to_ms"),
            "n",
            "max_lag_ms",
        )
    )


# Jobs of this module that take (spark, root).
JOBS = (
    "parse_event_lines",
    "event_lines_reject_summary",
    "bounded_watermark_per_row",
    "ascending_watermark_per_row",
    "union_watermark_per_row",
    "event_time_window_count",
    "custom_watermark_window_count",
    "late_row_split",
    "late_window_split",
    "lateness_report_per_key",
    "allowed_lateness_counts",
    "window_count_upsert",
    "early_counts_event_time",
    "event_followups",
    "arrival_followups",
    "late_event_lag_histogram",
)
