"""Jobs over the sensor ``readings`` table (and ``gate_commands`` for the gate).

Every job takes the Spark session and the folder holding the tables and returns a
DataFrame; jobs with table outputs also write them (under ``out``, by default a fresh
folder in the session's checkpoint folder) and return the main output read back.

Common row rules: a reading's event time ``ts`` is ``ts_ms`` as a millisecond timestamp;
``sensor_id`` is compared exactly (case and spaces kept); repeated deliveries are exact
copies sharing ``reading_id`` and are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_ms, ts_from_ms
from eventlens.operators import early as early_ops
from eventlens.operators import joins, timers
from eventlens.operators.scan import Scan, prefix_scan
from eventlens.operators.transforms import filter_rows, project, tag_route, threshold_alarm
from eventlens.operators.watermark import arrival_max_before, watermark_ms
from eventlens.operators.windows import dedup_within_groups, window_aggregate, window_bounds
from eventlens.session import scratch_path
from eventlens.sources.sinks import append_unseen, read_route, upsert, write_routed
from eventlens.sources.tables import read_table

FREEZING_C = 32.0
CORE_SENSOR = "sn-core-01"
CORE_SENSORS = ("sn-core-01", "sn-core-02", "sn-core-03")
ARRIVAL = ["ingest_ts", "reading_id"]
CLEAN_SCHEMA = "reading_id BIGINT, sensor_id STRING, ts TIMESTAMP, temperature DOUBLE, ingest_ts TIMESTAMP"
ALARM_SCHEMA = "reading_id BIGINT, sensor_id STRING, temperature DOUBLE, is_alarm BOOLEAN"


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def keyed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a sensor and an event time (the input of the per-sensor jobs)."""
    return raw_readings(spark, root).where(F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull())


def is_valid() -> F.Column:
    return F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()


# ---------------------------------------------------------------- ingest


def readings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate, quarantine and deduplicate raw readings into the clean readings table.

    Rows missing ``sensor_id``, ``ts_ms`` or ``temperature`` go unchanged to the reject
    output; NaN, 0.0 and -999.0 are valid values. One row per ``reading_id`` is kept. Both
    outputs are written by one job (``<out>/output=clean`` and ``<out>/output=reject``),
    overwriting, so reruns give the same table.
    """
    out = out or scratch_path(spark, "readings_ingest")
    rows = raw_readings(spark, root).dropDuplicates(["reading_id"])
    tagged = tag_route(
        rows.withColumn("ts", ts_from_ms("ts_ms")),
        {"clean": is_valid(), "reject": ~is_valid()},
    )
    write_routed(tagged, out)
    return read_route(spark, out, "clean", CLEAN_SCHEMA)


def readings_incremental_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge readings, delivered in increments by hour of arrival, into the table at ``out``.

    All hours delivered are validated and merged in one job: unseen ids are appended to the
    clean output and invalid rows to the reject output. Copies of a reading share its arrival
    hour, so a merge reads only the hours it delivers. Merging an increment again appends
    nothing and any order gives the same table, which equals ``readings_ingest``'s clean output.
    """
    out = out or scratch_path(spark, "readings_merge")
    hour = F.floor(F.unix_micros("ingest_ts") / F.lit(3_600_000_000))
    routed = tag_route(
        raw_readings(spark, root).withColumn("ts", ts_from_ms("ts_ms")).withColumn("arrival_hour", hour),
        {"clean": is_valid(), "reject": ~is_valid()},
    )
    append_unseen(spark, routed, out, "reading_id", "arrival_hour")
    return spark.read.schema(f"{CLEAN_SCHEMA}, output STRING").parquet(out).where("output = 'clean'").drop("output").select(
        "reading_id", "sensor_id", "ts", "temperature", "ingest_ts"
    )


# ---------------------------------------------------------------- row-level


def sensor_id_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every reading mapped to its ``sensor_id``: one row per input row, nulls kept."""
    return project(raw_readings(spark, root), ["sensor_id"])


def single_sensor_filter(spark: SparkSession, root: str, sensor: str = CORE_SENSOR) -> DataFrame:
    """All rows (copies included) of one sensor, compared exactly."""
    return filter_rows(raw_readings(spark, root), F.col("sensor_id") == F.lit(sensor))


def readings_union(spark: SparkSession, root: str, sensors: Sequence[str] = CORE_SENSORS) -> DataFrame:
    """Union, keeping duplicates, of the feeds of several sensors.

    The feeds are slices of one table, so their union is computed as one scan with a
    membership filter — the same multiset as ``union_all`` of the per-sensor filters,
    without reading the table once per feed.
    """
    return raw_readings(spark, root).where(F.col("sensor_id").isin(*sensors))


def freezing_alarm(
    spark: SparkSession, root: str, out: str | None = None, threshold: float = FREEZING_C
) -> DataFrame:
    """Main output of all readings with ``is_alarm``, and an alarm side output of ids.

    ``is_alarm`` is ``temperature < threshold`` (null and NaN are not alarms). One job
    writes both outputs: ``<out>/output=main`` (one row per reading) and
    ``<out>/output=alarm`` (the ``sensor_id`` of every alarm reading).
    """
    out = out or scratch_path(spark, "freezing_alarm")
    rows = threshold_alarm(
        dedup_within_groups(raw_readings(spark, root), [], "reading_id"), "temperature", threshold
    ).select("reading_id", "sensor_id", "temperature", "is_alarm")
    write_routed(tag_route(rows, {"main": F.lit(True), "alarm": F.col("is_alarm")}), out)
    return read_route(spark, out, "main", ALARM_SCHEMA)


def freezing_alarm_ids(spark: SparkSession, out: str) -> DataFrame:
    """The alarm side output written by ``freezing_alarm``."""
    return read_route(spark, out, "alarm", "sensor_id STRING")


# ---------------------------------------------------------------- windows


def _window_output(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select("sensor_id", *window_bounds(), *cols)


def alarm_counts_per_window(
    spark: SparkSession, root: str, size_ms: int = 60_000, threshold: float = FREEZING_C
) -> DataFrame:
    """Per sensor and window with at least one alarm: alarms and all readings."""
    rows = threshold_alarm(keyed_readings(spark, root), "temperature", threshold)
    agg = window_aggregate(
        rows,
        ["sensor_id"],
        "ts_ms",
        size_ms,
        [
            F.count_if("is_alarm").alias("n_alarms"),
            F.count(F.lit(1)).alias("n_rows"),
        ],
        id_col="reading_id",
    ).where(F.col("n_alarms") > 0)
    return _window_output(agg, ["n_alarms", "n_rows"])


def tumbling_avg_temp(spark: SparkSession, root: str, size_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor and tumbling window of event time."""
    agg = window_aggregate(
        keyed_readings(spark, root), ["sensor_id"], "ts_ms", size_ms,
        [F.avg("temperature").alias("avg_temp")], id_col="reading_id",
    )
    return agg.select("sensor_id", "avg_temp", *window_bounds())


def tumbling_avg_arrival_time(spark: SparkSession, root: str, size_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor and tumbling window of arrival time (``ingest_ts``).

    The event time is ignored, so rows without ``ts_ms`` count.
    """
    rows = raw_readings(spark, root).where(F.col("sensor_id").isNotNull()).withColumn(
        "arrival_ms", F.unix_millis("ingest_ts")
    )
    agg = window_aggregate(
        rows, ["sensor_id"], "arrival_ms", size_ms,
        [F.avg("temperature").alias("avg_temp")], id_col="reading_id",
    )
    return agg.select("sensor_id", "avg_temp", *window_bounds())


def tumbling_min_max_temp(spark: SparkSession, root: str, size_ms: int = 5000) -> DataFrame:
    """Lowest and highest temperature per sensor and tumbling window.

    Min and max are idempotent, so repeated deliveries need no deduplication here.
    """
    agg = window_aggregate(
        keyed_readings(spark, root), ["sensor_id"], "ts_ms", size_ms,
        [F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp")],
    )
    return agg.select("sensor_id", "min_temp", "max_temp", *window_bounds())


def sliding_min_temp(
    spark: SparkSession, root: str, size_ms: int = 10_000, slide_ms: int = 5000
) -> DataFrame:
    """Lowest temperature per sensor and sliding window (each row is in size/slide windows)."""
    agg = window_aggregate(
        keyed_readings(spark, root), ["sensor_id"], "ts_ms", size_ms,
        [F.min("temperature").alias("min_temp")], slide_ms=slide_ms,
    )
    return _window_output(agg, ["min_temp"])


def sensor_window_profile(spark: SparkSession, root: str, size_ms: int = 60_000) -> DataFrame:
    """Per sensor and window: rows, rows with a temperature, and mean/min/max in one pass."""
    agg = window_aggregate(
        keyed_readings(spark, root), ["sensor_id"], "ts_ms", size_ms,
        [
            F.count(F.lit(1)).alias("n"),
            F.count("temperature").alias("n_temp"),
            F.avg("temperature").alias("avg_temp"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
        ],
        id_col="reading_id",
    )
    return _window_output(agg, ["n", "n_temp", "avg_temp", "min_temp", "max_temp"])


# ---------------------------------------------------------------- running


def sensor_running_min(spark: SparkSession, root: str) -> DataFrame:
    """After every reading (arrival order), the sensor's lowest temperature so far.

    ``first_ts`` is the event time of the sensor's first reading. A busy sensor is spread
    over many tasks by the keyed prefix scan.
    """
    rows = keyed_readings(spark, root)
    scanned = prefix_scan(
        rows.select("reading_id", "sensor_id", "ts_ms", "temperature", "ingest_ts"),
        order=ARRIVAL,
        scans=[Scan("min_temp", "min", "temperature"), Scan("first_ms", "first", "ts_ms")],
        keys=["sensor_id"],
        inclusive=True,
        copies_by="reading_id",
    )
    return scanned.select("reading_id", "sensor_id", ts_from_ms("first_ms").alias("first_ts"), "min_temp")


def sensor_running_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Fold each sensor's readings with a keep-the-minimum reducer, emitting every step.

    The first reading is emitted unchanged; later steps carry ``ts_ms = 0`` (the reducer's
    placeholder) and the smaller of the previous result and the new temperature.
    """
    rows = keyed_readings(spark, root).where(F.col("temperature").isNotNull())
    scanned = prefix_scan(
        rows.select("reading_id", "sensor_id", "ts_ms", "temperature", "ingest_ts"),
        order=ARRIVAL,
        scans=[Scan("run_min", "min", "temperature"), Scan("steps", "count", F.lit(1))],
        keys=["sensor_id"],
        inclusive=True,
        copies_by="reading_id",
    )
    first = F.col("steps") == 1
    return scanned.select(
        "reading_id",
        "sensor_id",
        F.when(first, F.col("ts_ms")).otherwise(F.lit(0).cast("bigint")).alias("ts_ms"),
        F.when(first, F.col("temperature")).otherwise(F.col("run_min")).alias("temperature"),
    )


# ---------------------------------------------------------------- lateness


def late_readings_audit(spark: SparkSession, root: str, delay_ms: int = 5000) -> DataFrame:
    """Per sensor: readings, readings behind the arrival watermark, and the worst lag.

    The watermark of a reading is the greatest event time among readings that arrived
    strictly earlier, minus ``delay_ms``, shared by all sensors (readings without a
    sensor still advance it).
    """
    rows = (
        raw_readings(spark, root)
        .where(F.col("ts_ms").isNotNull())
        .select("reading_id", "sensor_id", "ts_ms", "ingest_ts")
    )
    marked = arrival_max_before(rows, "ts_ms", ARRIVAL, copies_by="reading_id").withColumn(
        "wm", watermark_ms("max_before_ms", delay_ms)
    )
    late = F.coalesce(F.col("ts_ms") < F.col("wm"), F.lit(False))
    return marked.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.col("wm") - F.col("ts_ms"))).alias("max_behind_ms"),
    )


def readings_late_corrected_avg(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    size_ms: int = 5000,
    delay_ms: int = 5000,
    lateness_ms: int = 5000,
) -> DataFrame:
    """Window means that accept late readings within ``lateness_ms``, upserted by window.

    A reading counts when its arrival watermark is null or below ``window_end - 1 +
    lateness``. On a stored log a window's first result and its corrections are known at once,
    so only the last one is upserted into the result table, which keeps the result of most
    readings per sensor and window.
    """
    out = out or scratch_path(spark, "late_corrected_avg")
    rows = (
        raw_readings(spark, root)
        .where(is_valid())
        .select("reading_id", "sensor_id", "ts_ms", "temperature", "ingest_ts")
    )
    marked = arrival_max_before(rows, "ts_ms", ARRIVAL, copies_by="reading_id").withColumn(
        "wm", watermark_ms("max_before_ms", delay_ms)
    )
    windowed = marked.withColumn("window_start_ms", floor_ms("ts_ms", size_ms)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms)
    )
    last = F.col("window_end_ms") - F.lit(1)
    on_time = F.col("wm").isNull() | (F.col("wm") < last)
    counted = on_time | (F.col("wm") < last + F.lit(lateness_ms))
    group = ["sensor_id", "window_start_ms", "window_end_ms"]
    results = windowed.where(counted).groupBy(*group).agg(F.count("*").alias("n"), F.avg("temperature").alias("avg_temp"))
    final = upsert(spark, results, out, group, ["n"])
    return _window_output(final, ["n", "avg_temp"])


# ---------------------------------------------------------------- timers


def rising_temp_alert(spark: SparkSession, root: str, hold_ms: int = 1000) -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall within ``hold_ms``."""
    rows = keyed_readings(spark, root)
    alerts = timers.rising_alerts(rows, "sensor_id", "ts_ms", "temperature", "reading_id", hold_ms)
    return alerts.select("sensor_id", ts_from_ms("alert_ms").alias("alert_ts"))


def rising_alerts_per_hour(spark: SparkSession, root: str, hold_ms: int = 1000) -> DataFrame:
    """Rising-temperature alerts counted per sensor and UTC hour."""
    rows = keyed_readings(spark, root)
    alerts = timers.rising_alerts(rows, "sensor_id", "ts_ms", "temperature", "reading_id", hold_ms)
    return (
        alerts.groupBy("sensor_id", floor_ms("alert_ms", 3_600_000).alias("hour_ms"))
        .agg(F.count(F.lit(1)).alias("n_alerts"))
        .select("sensor_id", ts_from_ms("hour_ms").alias("hour_start"), "n_alerts")
    )


def early_counts_clock(
    spark: SparkSession, root: str, sensor: str = CORE_SENSOR, size_ms: int = 10_000
) -> DataFrame:
    """For one sensor, each arrival-time window's count at every second, then a final."""
    rows = raw_readings(spark, root).where(F.col("sensor_id") == F.lit(sensor)).dropDuplicates(["reading_id"])
    return early_ops.early_counts_clock(rows, ["sensor_id"], "ingest_ts", size_ms)


def periodic_count(
    spark: SparkSession, root: str, sensor: str = CORE_SENSOR, period_ms: int = 10_000
) -> DataFrame:
    """For one sensor, the retained reading count ``period_ms`` after each arming reading.

    The clock is the arrival time. Table form of the resumable streaming job.
    """
    rows = (
        raw_readings(spark, root)
        .where(F.col("sensor_id") == F.lit(sensor))
        .withColumn("arrival_us", F.unix_micros("ingest_ts"))
    )
    fired = timers.periodic_counts(rows, "sensor_id", "arrival_us", "reading_id", period_ms * 1000)
    return fired.select("sensor_id", F.timestamp_micros("fire_ms").alias("fire_ts"), "n")


# ---------------------------------------------------------------- gate


def gated_readings(spark: SparkSession, root: str) -> DataFrame:
    rows = keyed_readings(spark, root).select("reading_id", "sensor_id", "ts_ms", "temperature").dropDuplicates(["reading_id"])
    commands = read_table(spark, root, "gate_commands")
    return joins.timed_gate(
        rows, commands, "sensor_id", "ts_ms", "reading_id", "ts_ms", "duration_ms", "command_id"
    )


def timed_gate(spark: SparkSession, root: str) -> DataFrame:
    """Readings that pass their sensor's command-controlled gate (see ``joins.timed_gate``)."""
    return gated_readings(spark, root).select(
        "reading_id", "sensor_id", ts_from_ms("ts_ms").alias("ts"), "temperature"
    )


def gated_window_avg(spark: SparkSession, root: str, size_ms: int = 5000) -> DataFrame:
    """Per sensor and tumbling window, count and mean of the readings the gate passed."""
    agg = window_aggregate(
        gated_readings(spark, root), ["sensor_id"], "ts_ms", size_ms,
        [F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("avg_temp")],
    )
    return _window_output(agg, ["n", "avg_temp"])


def sensor_gap_report(spark: SparkSession, root: str, min_gap_ms: int = 60_000) -> DataFrame:
    """Per sensor, every silence longer than ``min_gap_ms`` between consecutive readings.

    Readings are ordered by event time (then id); a gap runs from one reading's time to
    the next reading's time. The previous reading per sensor comes from a keyed prefix
    scan, so a busy sensor is spread over many tasks.
    Columns: ``sensor_id``, ``gap_start``, ``gap_end``, ``gap_ms``.
    """
    rows = keyed_readings(spark, root).select("reading_id", "sensor_id", "ts_ms")
    scanned = prefix_scan(
        rows, ["ts_ms", "reading_id"], [Scan("prev_ms", "last", "ts_ms")], keys=["sensor_id"], copies_by="reading_id"
    )
    gap = F.col("ts_ms") - F.col("prev_ms")
    return scanned.where(gap > F.lit(min_gap_ms)).select(
        "sensor_id", ts_from_ms("prev_ms").alias("gap_start"), ts_from_ms("ts_ms").alias("gap_end"), gap.alias("gap_ms")
    )


def gate_open_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the periods its gate was open, with the command that opened each.

    A valid command (positive duration) opens the gate at its time and closes it at time
    plus duration; any close ends the period, even when a later command reopened the gate
    in between. At one instant closes come before opens. A period starts at an open that
    finds the gate closed and ends at the first close after it.
    Columns: ``sensor_id``, ``open_ts``, ``close_ts``, ``command_id``.
    """
    commands = read_table(spark, root, "gate_commands").where(F.col("duration_ms") > 0)
    opens = commands.select("sensor_id", F.col("ts_ms").alias("t"), F.lit(1).alias("rank"), "command_id")
    closes = commands.select(
        "sensor_id", (F.col("ts_ms") + F.col("duration_ms")).alias("t"), F.lit(0).alias("rank"), "command_id"
    )
    edges = opens.unionByName(closes)
    order = ["t", "rank", "command_id"]
    before = prefix_scan(
        edges, order, [Scan("prev_rank", "last", "rank")], keys=["sensor_id"]
    ).withColumn("starts", (F.col("rank") == 1) & F.coalesce(F.col("prev_rank") == 0, F.lit(True)))
    periods = prefix_scan(
        before, order, [Scan("period", "sum", F.col("starts").cast("long"))], keys=["sensor_id"], inclusive=True
    ).where(F.col("period") > 0)
    return (
        periods.groupBy("sensor_id", "period")
        .agg(
            F.min(F.when(F.col("starts"), F.col("t"))).alias("open_ms"),
            F.min(F.when(F.col("rank") == 0, F.col("t"))).alias("close_ms"),
            F.min_by(F.col("command_id"), F.when(F.col("starts"), F.col("t"))).alias("command_id"),
        )
        .select("sensor_id", ts_from_ms("open_ms").alias("open_ts"), ts_from_ms("close_ms").alias("close_ts"), "command_id")
    )


def gated_reading_share_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC hour: readings, readings the gate passed, and the passed share.

    Only sensors that received at least one valid command appear; a low share points at
    commands that expire before their sensor's readings arrive.
    Columns: ``sensor_id``, ``hour_start``, ``n_readings``, ``n_passed``, ``share_passed``.
    """
    rows = keyed_readings(spark, root).dropDuplicates(["reading_id"])
    commanded = read_table(spark, root, "gate_commands").where(F.col("duration_ms") > 0).select("sensor_id").distinct()
    hour = floor_ms("ts_ms", 3_600_000).alias("hour_ms")
    totals = rows.join(commanded, "sensor_id", "left_semi").groupBy("sensor_id", hour).agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    passed = gated_readings(spark, root).groupBy("sensor_id", hour).agg(F.count(F.lit(1)).alias("n_passed"))
    return (
        totals.join(passed, ["sensor_id", "hour_ms"], "left")
        .select(
            "sensor_id",
            ts_from_ms("hour_ms").alias("hour_start"),
            "n_readings",
            F.coalesce("n_passed", F.lit(0)).alias("n_passed"),
            (F.coalesce("n_passed", F.lit(0)) / F.col("n_readings")).alias("share_passed"),
        )
    )


# Jobs of this module that take (spark, root).
JOBS = (
    "readings_ingest",
    "readings_incremental_merge",
    "sensor_id_projection",
    "single_sensor_filter",
    "readings_union",
    "freezing_alarm",
    "alarm_counts_per_window",
    "tumbling_avg_temp",
    "tumbling_avg_arrival_time",
    "tumbling_min_max_temp",
    "sliding_min_temp",
    "sensor_window_profile",
    "sensor_running_min",
    "sensor_running_reduce",
    "late_readings_audit",
    "readings_late_corrected_avg",
    "rising_temp_alert",
    "rising_alerts_per_hour",
    "early_counts_clock",
    "periodic_count",
    "timed_gate",
    "gated_window_avg",
    "sensor_gap_report",
    "gate_open_intervals",
    "gated_reading_share_per_hour",
)
