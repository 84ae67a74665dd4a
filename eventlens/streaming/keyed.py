"""Live results from keyed state: processors for ``transformWithStateInPandas``.

A stream's results must not depend on how its rows are cut into micro-batches. The processors
therefore follow a log whose rows carry the watermark of their arrival (``logs.event_log``), and only
the time at which a result is due comes from Spark's watermark. That one runs on the greatest event
time so far, which never falls, so Spark drops no row for being late.

Keys are dealt into a fixed number of groups. A group keeps all its open items in one list and sets
one timer, for the next item due. The list is stored as Arrow batches, so a micro-batch costs a few
state calls per group, not per key or row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.operators.timers import RisingAlert

GROUPS = 64
"""Groups of a keyed stream; part of its checkpoint, so a running job keeps the number it began with."""
LAST_MS = 253_402_300_799_999
"""The end of year 9999, the latest time Spark's clock can show."""

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb(spark: SparkSession) -> Iterator[None]:
    """Let the streams started inside keep their state in RocksDB, which keyed state needs."""
    before = spark.conf.get(PROVIDER_CONF)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER_CONF, before)


def on_clock(log: DataFrame, greatest_ms: Column) -> DataFrame:
    """Set Spark's watermark to one millisecond before the greatest event time so far."""
    clock = F.timestamp_millis(F.greatest(F.lit(1), F.least(greatest_ms, F.lit(LAST_MS))))
    return log.withColumn("clock", clock).withWatermark("clock", "1 millisecond")


def pack(rows: list[tuple] | pd.DataFrame, schema: pa.Schema) -> tuple[bytes]:
    """Rows as the value of a state."""
    if isinstance(rows, pd.DataFrame):
        batch = pa.RecordBatch.from_pandas(rows, schema, preserve_index=False)
    else:
        columns = zip(*rows) if rows else [()] * len(schema)
        batch = pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_batch(batch)
    return (sink.getvalue().to_pybytes(),)


def unpack(value: tuple[bytes]) -> Iterator[tuple]:
    """The rows that ``pack`` stored."""
    table = pa.ipc.open_stream(value[0]).read_all()
    return zip(*(column.to_pylist() for column in table.columns))


def unpack_frames(values: Iterable[tuple[bytes] | None], schema: pa.Schema) -> pd.DataFrame:
    """All rows of several values that ``pack`` stored."""
    tables = [pa.ipc.open_stream(value[0]).read_all() for value in values if value]
    return pa.concat_tables([schema.empty_table(), *tables]).to_pandas()


class WindowCounts(StatefulProcessor):
    """Counts per key and tumbling window, then an update for every tolerated late row.

    A window's first result comes when the watermark has passed it, or with its first late row. It is
    forgotten once the watermark has passed it by ``lateness_ms``, since later rows are dropped.
    """

    OPEN = pa.schema([("key", pa.string()), ("window_start_ms", pa.int64()), ("n", pa.int64()), ("fired", pa.bool_())])
    RESULT = "key STRING, window_start_ms BIGINT, n BIGINT, is_update BOOLEAN"

    def __init__(self, size_ms: int, delay_ms: int, lateness_ms: int) -> None:
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "packed BINARY")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows)
        start = new["ts_ms"] // self.size_ms * self.size_ms
        behind = (new["max_before_ms"] - self.delay_ms - (start + self.size_ms - 1)).fillna(-1)
        found = pd.DataFrame({"key": new["key"], "start": start, "on_time": behind < 0, "late": (behind >= 0) & (behind < self.lateness_ms)})
        counts = found[found["on_time"] | found["late"]].groupby(["key", "start"], sort=False)[["on_time", "late"]].sum()
        windows = self._windows()
        results = []
        for window, on_time, late in zip(counts.index, counts["on_time"].tolist(), counts["late"].tolist()):
            n, fired = windows.get(window, (0, False))
            n += on_time
            if late and n and not fired:
                results.append((*window, n, False))
                fired = True
            for _ in range(late):
                n += 1
                results.append((*window, n, fired))
                fired = True
            windows[window] = n, fired
        return self._close(windows, results, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._close(self._windows(), [], timerValues.getCurrentWatermarkInMs())

    def _windows(self) -> dict[tuple[str, int], tuple[int, bool]]:
        stored = self.open.get()
        return {(key, start): (n, fired) for key, start, n, fired in unpack(stored)} if stored else {}

    def _close(self, windows: dict, results: list[tuple], clock_ms: int) -> Iterator[pd.DataFrame]:
        """Report windows that the clock has closed, and wait for the next one."""
        left, due = [], []
        for (key, start), (n, fired) in windows.items():
            closes = start + self.size_ms - 1 + self.delay_ms - 1
            if not fired and closes <= clock_ms:
                results.append((key, start, n, False))
                fired = True
            ends = closes + self.lateness_ms if fired else closes
            if ends > clock_ms:
                left.append((key, start, n, fired))
                due.append(ends)
        if left:
            self.open.update(pack(left, self.OPEN))
        else:
            self.open.clear()
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if due:
            self.handle.registerTimer(max(1, min(due)))
        if results:
            yield pd.DataFrame(results, columns=["key", "window_start_ms", "n", "is_update"])


def window_counts(log: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    """``WindowCounts`` over a live log of events with ``max_before_ms``, the greatest time before each."""
    group = F.pmod(F.xxhash64("key", F.floor(F.col("ts_ms") / size_ms)), F.lit(GROUPS)).alias("group")
    rows = on_clock(log, F.greatest("max_before_ms", "ts_ms")).select(group, "key", "ts_ms", "max_before_ms", "clock")
    counts = rows.groupBy("group").transformWithStateInPandas(
        WindowCounts(size_ms, delay_ms, lateness_ms), WindowCounts.RESULT, outputMode="Append", timeMode="EventTime"
    )
    return counts.withColumn("window_end_ms", F.col("window_start_ms") + size_ms)


class Waiting:
    """Rows of a group that wait for the clock, stored by the hour of their ``ts_ms``.

    A group may hold all that a busy key sends in days. Rows are stored in parts as they come and read
    back an hour at a time, so a task holds no more than that.
    """

    HOUR_MS = 3_600_000
    PART_ROWS = 100_000

    def __init__(self, handle: StatefulProcessorHandle, schema: pa.Schema) -> None:
        self.schema = schema
        self.parts = handle.getMapState("waiting_hours", "hour BIGINT, part BIGINT", "packed BINARY")

    def add(self, frames: Iterable[pd.DataFrame]) -> int | None:
        """Store rows and return their least time."""
        count, held, least = Counter(hour for hour, _ in self.parts.keys()), [], []
        for frame in frames:
            if len(frame):
                held.append(frame[self.schema.names])
                least.append(int(frame["ts_ms"].min()))
            if sum(map(len, held)) >= self.PART_ROWS:
                self._store(held, count)
                held = []
        self._store(held, count)
        return min(least, default=None)

    def _store(self, frames: list[pd.DataFrame], count: Counter) -> None:
        if frames:
            rows = pd.concat(frames, ignore_index=True)
            for hour, part in rows.groupby(rows["ts_ms"] // self.HOUR_MS):
                self.parts.updateValue((int(hour), count[hour]), pack(part, self.schema))
                count[hour] += 1

    def due(self, clock_ms: int) -> Iterator[pd.DataFrame]:
        """Take out the rows that the clock has reached, by hour."""
        hours = Counter(hour for hour, _ in self.parts.keys())
        for hour in sorted(hour for hour in hours if hour * self.HOUR_MS <= clock_ms):
            keys = [(hour, part) for part in range(hours[hour])]
            rows = unpack_frames((self.parts.getValue(key) for key in keys), self.schema)
            for key in keys:
                self.parts.removeKey(key)
            reached = rows["ts_ms"] <= clock_ms
            if not reached.all():
                self._store([rows[~reached]], Counter())
            yield rows[reached]

    def next_ms(self, clock_ms: int) -> int | None:
        """When to look again: the next hour that has rows, or the next row of the clock's own hour."""
        hours = Counter(hour for hour, _ in self.parts.keys())
        if not hours:
            return None
        hour = min(hours)
        if hour * self.HOUR_MS > clock_ms:
            return hour * self.HOUR_MS
        return min(int(unpack_frames([self.parts.getValue((hour, part))], self.schema)["ts_ms"].min()) for part in range(hours[hour]))


def wake_at(handle: StatefulProcessorHandle, due_ms: int) -> None:
    """Keep one timer, the earliest asked for."""
    timers = list(handle.listTimers())
    if not timers or due_ms < min(timers):
        for timer in timers:
            handle.deleteTimer(timer)
        handle.registerTimer(max(1, due_ms))


class RisingAlerts(StatefulProcessor):
    """Alerts for sensors whose temperature rises and does not fall again within ``hold_ms``.

    Readings wait until Spark's watermark has passed them, so that they are applied in order. A fall
    in time cancels the alert that is pending.
    """

    WAITING = pa.schema([("sensor_id", pa.string()), ("ts_ms", pa.int64()), ("reading_id", pa.int64()), ("temperature", pa.float64())])
    SENSORS = pa.schema([("sensor_id", pa.string()), ("previous", pa.float64()), ("deadline_ms", pa.int64())])
    RESULT = "sensor_id STRING, alert_ms BIGINT"

    def __init__(self, hold_ms: int) -> None:
        self.hold_ms = hold_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = Waiting(handle, self.WAITING)
        self.sensors = handle.getValueState("sensors", "packed BINARY")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        wake_at(self.handle, self.waiting.add(rows))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        clock_ms = timerValues.getCurrentWatermarkInMs()
        sensors: dict[str, RisingAlert] = {}
        stored = self.sensors.get()
        for sensor, previous, deadline in unpack(stored) if stored else ():
            sensors[sensor] = RisingAlert(self.hold_ms)
            sensors[sensor].prev, sensors[sensor].deadline = previous, deadline
        for readings in self.waiting.due(clock_ms):
            ordered = readings.drop_duplicates().sort_values(["sensor_id", "ts_ms", "reading_id"])  # copies of a reading count once
            alerts = [
                (sensor, sensors.setdefault(sensor, RisingAlert(self.hold_ms)).step(ts_ms, temperature))
                for sensor, ts_ms, temperature in zip(*(ordered[c].tolist() for c in ("sensor_id", "ts_ms", "temperature")))
            ]
            yield from self._raised(alerts)
        yield from self._raised([(n, s.flush()) for n, s in sensors.items() if s.deadline is not None and s.deadline <= clock_ms])
        self.sensors.update(pack([(sensor, state.prev, state.deadline) for sensor, state in sensors.items()], self.SENSORS))
        due = [s.deadline for s in sensors.values() if s.deadline is not None]
        following = self.waiting.next_ms(clock_ms)
        if due or following is not None:
            wake_at(self.handle, min(due if following is None else [*due, following]))

    @staticmethod
    def _raised(alerts: list[tuple]) -> Iterator[pd.DataFrame]:
        alerts = [alert for alert in alerts if alert[1] is not None]
        if alerts:
            yield pd.DataFrame(alerts, columns=["sensor_id", "alert_ms"])


def rising_alerts(readings: DataFrame, hold_ms: int, delay: str) -> DataFrame:
    """``RisingAlerts`` over a stream of readings; those later than ``delay`` raise no alert."""
    rows = readings.where("sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL")
    rows = rows.withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark("ts", delay)
    group = F.pmod(F.xxhash64("sensor_id"), F.lit(GROUPS)).alias("group")
    return rows.select(group, "sensor_id", "ts_ms", "reading_id", "temperature", "ts").groupBy("group").transformWithStateInPandas(
        RisingAlerts(hold_ms), RisingAlerts.RESULT, outputMode="Append", timeMode="EventTime"
    )


class TimedGate(StatefulProcessor):
    """Readings of two tagged inputs' union that find their sensor's gate open.

    A row is a reading, or a switch of the gate (``opens`` set). Readings wait until Spark's watermark
    has passed them, so that commands up to the watermark's delay late still count; later readings are
    judged at once. Switches are forgotten ``memory_ms`` after the watermark has passed them, except the
    latest of a sensor, and readings older than that are left out.
    """

    WAITING = pa.schema([("reading_id", pa.int64()), ("sensor_id", pa.string()), ("ts_ms", pa.int64()), ("temperature", pa.float64())])
    SWITCHES = pa.schema([("sensor_id", pa.string()), ("ts_ms", pa.int64()), ("opens", pa.bool_())])
    RESULT = "reading_id BIGINT, sensor_id STRING, ts_ms BIGINT, temperature DOUBLE"

    def __init__(self, memory_ms: int) -> None:
        self.memory_ms = memory_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = Waiting(handle, self.WAITING)
        self.switches = handle.getValueState("switches", "packed BINARY")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        clock_ms, added = timerValues.getCurrentWatermarkInMs(), []

        def readings() -> Iterator[pd.DataFrame]:
            for new in rows:
                switched = new["opens"].notna()
                if switched.any():
                    added.append(new.loc[switched, self.SWITCHES.names].astype({"opens": bool}))
                yield new[~switched]

        least_ms = self.waiting.add(readings())
        if added:
            known = unpack_frames([self.switches.get()], self.SWITCHES)
            self.switches.update(pack(self._recent(pd.concat([known, *added]), clock_ms), self.SWITCHES))
        if least_ms is not None and least_ms <= clock_ms:
            yield from self._judge(clock_ms)
        elif least_ms is not None:
            wake_at(self.handle, least_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._judge(timerValues.getCurrentWatermarkInMs())

    def _judge(self, clock_ms: int) -> Iterator[pd.DataFrame]:
        """Report what passed up to the clock, and wait for the next reading."""
        for readings in self.waiting.due(clock_ms):
            yield from self._passed(readings, clock_ms)
        following = self.waiting.next_ms(clock_ms)
        if following is not None:
            wake_at(self.handle, following)

    def _recent(self, switches: pd.DataFrame, clock_ms: int) -> pd.DataFrame:
        """Switches in order, one per instant, without those that no reading can meet any more."""
        ordered = switches.sort_values(["sensor_id", "ts_ms", "opens"]).drop_duplicates(["sensor_id", "ts_ms"], keep="last")
        replaced_ms = ordered.groupby("sensor_id")["ts_ms"].shift(-1)
        return ordered[~(replaced_ms <= clock_ms - self.memory_ms)]

    def _passed(self, readings: pd.DataFrame, clock_ms: int) -> Iterator[pd.DataFrame]:
        """The readings whose latest switch, at their own instant at the latest, opened the gate."""
        readings = readings[readings["ts_ms"] > clock_ms - self.memory_ms]
        if readings.empty:
            return
        switches = unpack_frames([self.switches.get()], self.SWITCHES)
        judged = pd.merge_asof(readings.sort_values("ts_ms"), switches.sort_values("ts_ms"), on="ts_ms", by="sensor_id")
        passed = judged.loc[judged["opens"].eq(True), self.WAITING.names]
        if len(passed):
            yield passed


PARTS = 8
"""Groups that share a sensor's readings in the gate, so that a busy sensor spreads over tasks."""


def timed_gate(readings: DataFrame, commands: DataFrame, delay: str, memory_ms: int) -> DataFrame:
    """``TimedGate`` over a stream of distinct readings and a stream of commands.

    Every command switches its sensor's gate in all groups that hold the sensor's readings.
    """
    keyed = F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull()
    part = F.pmod(F.xxhash64("reading_id"), F.lit(PARTS)).cast("int")
    rows = readings.where(keyed).select("reading_id", "sensor_id", "ts_ms", "temperature", F.lit(None).cast("boolean").alias("opens"), part.alias("part"))
    end_ms = F.col("ts_ms") + F.col("duration_ms")
    switch = F.array(*(F.struct(at.alias("at_ms"), F.lit(opens).alias("opens")) for at, opens in ((F.col("ts_ms"), True), (end_ms, False))))
    switches = commands.where(keyed & (F.col("duration_ms") > 0)).select("sensor_id", F.explode(switch).alias("switch"))
    switches = switches.select("sensor_id", "switch.*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    both = rows.unionByName(switches.withColumnRenamed("at_ms", "ts_ms"), allowMissingColumns=True)
    # Switches lie in the future when a command comes, so readings alone move the clock. Without its
    # column, Spark drops no row for being late.
    clock = F.timestamp_millis(F.when(F.col("opens").isNull(), F.greatest(F.lit(1), F.least("ts_ms", F.lit(LAST_MS)))).otherwise(1))
    timed = both.withColumn("clock", clock).withWatermark("clock", delay)
    group = F.pmod(F.xxhash64("sensor_id", "part"), F.lit(GROUPS)).alias("group")
    return timed.select(group, *TimedGate.WAITING.names, "opens").groupBy("group").transformWithStateInPandas(
        TimedGate(memory_ms), TimedGate.RESULT, outputMode="Append", timeMode="EventTime"
    )
