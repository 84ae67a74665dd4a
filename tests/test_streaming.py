"""Streaming jobs: results over several micro-batches, and restarts from the checkpoint.

Inputs are small tables written by the test as separate files; each file added before a
run is new input for that run. The same job called again with the same output folder
resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from eventlens.plans import readings
from eventlens.streaming import jobs
from eventlens.streaming.logs import arrival_hour, each_unseen
from eventlens.streaming.runner import latest_per_key, read_batches

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)

READINGS = pa.schema([
    ("reading_id", pa.int64()), ("sensor_id", pa.string()), ("ts_ms", pa.int64()),
    ("temperature", pa.float64()), ("ingest_ts", pa.timestamp("us", tz="UTC")),
])
TEXT = pa.schema([
    ("line_id", pa.int64()), ("source", pa.string()),
    ("received_ts", pa.timestamp("us", tz="UTC")), ("value", pa.string()),
])
ACTIONS = pa.schema([("action_id", pa.int64()), ("user_id", pa.string()), ("action", pa.string()), ("ts_ms", pa.int64())])


def put(root: str, name: str, rows: list[tuple], schema: pa.Schema) -> None:
    os.makedirs(root, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, cols)})
    pq.write_table(table, os.path.join(root, name))


def as_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_word_totals_survive_restart(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    first = [(1, "tap-01", BASE, "a b a"), (2, "tap-01", BASE, ""), (3, "tap-02", BASE, "  ")]
    second = [(4, "tap-01", BASE, "b  c"), (5, "tap-03", BASE, "A a\t")]
    put(root, "text_lines.parquet", first, TEXT)
    jobs.streaming_word_count_totals(spark, root, out)
    put(root, "text_lines-2.parquet", second, TEXT)
    resumed = jobs.streaming_word_count_totals(spark, root, out)
    assert as_set(resumed, ["word", "n"]) == [("", 2), ("A", 1), ("a", 3), ("b", 2), ("c", 1)]


def test_ingest_drops_repeats_across_batches(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    r1 = (1, "s", 1000, 20.0, BASE)
    r2 = (2, "s", 2000, None, BASE + dt.timedelta(seconds=1))
    r3 = (3, None, 3000, 21.0, BASE + dt.timedelta(seconds=2))
    put(root, "readings.parquet", [r1, r2, r3], READINGS)
    jobs.streaming_readings_ingest(spark, root, out)
    put(root, "readings-2.parquet", [r1, (4, "s", 4000, float("nan"), BASE + dt.timedelta(seconds=3))], READINGS)
    clean = jobs.streaming_readings_ingest(spark, root, out)
    assert sorted(r["reading_id"] for r in clean.collect()) == [1, 4]
    assert spark.read.parquet(f"{out}/reject").count() == 2


def test_periodic_count_resumes_without_loss(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    secs = [1, 4, 9, 13, 23, 24, 40, 41, 55]
    rows = [(i + 1, "sn-core-01", 0, 1.0, BASE + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    put(root, "readings.parquet", rows[:4], READINGS)
    jobs.streaming_periodic_count(spark, root, out)
    put(root, "readings-2.parquet", rows[4:], READINGS)
    streamed = as_set(jobs.streaming_periodic_count(spark, root, out), ["fire_ts", "n"])
    whole = f"{scratch_dir}/whole"
    put(whole, "readings.parquet", rows, READINGS)
    table = as_set(readings.periodic_count(spark, whole), ["fire_ts", "n"])
    # The stream fires a timer only once the watermark passes it, so the pending timer
    # after the last row is still open; every earlier firing matches the table form.
    assert streamed == table[:-1]
    assert [n for _, n in table] == [3, 4, 6, 8, 9]


def test_rising_alert_stream_matches_table_on_closed_deadlines(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    pairs = [(1000, 10), (1300, 11), (1600, 11), (1900, 12), (2500, 13), (2800, 9), (3100, 0), (3400, 5),
             (3700, 6), (200_000, 1)]
    rows = [(i + 1, "a", t, float(v), BASE + dt.timedelta(milliseconds=t)) for i, (t, v) in enumerate(pairs)]
    put(root, "readings.parquet", rows[:5], READINGS)
    jobs.streaming_rising_alert(spark, root, out)
    put(root, "readings-2.parquet", rows[5:], READINGS)
    got = sorted(r["alert_ts"].replace(tzinfo=UTC).timestamp() if r["alert_ts"].tzinfo is None
                 else r["alert_ts"].timestamp() for r in jobs.streaming_rising_alert(spark, root, out).collect())
    assert got == [2.3, 4.7]


def test_resumable_periodic_count_equals_table_form(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    secs = [1, 4, 9, 13, 23, 24, 40, 41, 55, 56.5]
    rows = [(i + 1, "sn-core-01", 0, 1.0, BASE + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    rows.append((99, "other", 0, 1.0, BASE))
    put(root, "readings.parquet", rows[:5], READINGS)
    jobs.periodic_count_resumable(spark, root, out)
    put(root, "readings-2.parquet", rows[5:], READINGS)
    resumed = as_set(jobs.periodic_count_resumable(spark, root, out), ["fire_ts", "n"])
    whole = f"{scratch_dir}/whole"
    put(whole, "readings.parquet", rows, READINGS)
    assert resumed == as_set(readings.periodic_count(spark, whole), ["fire_ts", "n"])


def test_live_mode_keeps_running_until_stopped(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    put(root, "text_lines.parquet", [(1, "tap-01", BASE, "x y x")], TEXT)
    spark.conf.set("eventlens.streaming.triggerInterval", "1 second")
    try:
        jobs.streaming_word_count_totals(spark, root, out)
        (query,) = spark.streams.active
        query.processAllAvailable()
        put(root, "text_lines-2.parquet", [(2, "tap-01", BASE, "x")], TEXT)
        query.processAllAvailable()
        assert query.isActive
        totals = latest_per_key(spark, f"{out}/totals", "word STRING, n BIGINT", ["word"])
        assert as_set(totals, ["word", "n"]) == [("x", 3), ("y", 1)]
    finally:
        spark.conf.unset("eventlens.streaming.triggerInterval")
        for q in spark.streams.active:
            q.stop()


COMMANDS = pa.schema([
    ("command_id", pa.int64()), ("sensor_id", pa.string()), ("ts_ms", pa.int64()), ("duration_ms", pa.int64()),
])


def test_gate_state_carries_across_batches(spark, scratch_dir):
    root, out, whole = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/whole"
    base_ms = int(BASE.timestamp() * 1000)

    def reading(i, s, sensor="a"):
        return (i, sensor, base_ms + int(s * 1000), 20.0, BASE + dt.timedelta(seconds=s))

    first_readings = [reading(1, 0.5), reading(2, 1), reading(3, 6), reading(4, 2, "b")]
    second_readings = [reading(5, 10), reading(6, 11), reading(7, 14), reading(8, 16), reading(9, 30, "b")]
    first_commands = [(1, "a", base_ms + 1000, 10_000), (2, "b", base_ms + 1500, 20_000)]
    second_commands = [(3, "a", base_ms + 12_000, 3000), (4, "a", base_ms + 13_000, -1)]
    put(root, "readings.parquet", first_readings, READINGS)
    put(root, "gate_commands.parquet", first_commands, COMMANDS)
    jobs.streaming_timed_gate(spark, root, out)
    put(root, "readings-2.parquet", second_readings, READINGS)
    put(root, "gate_commands-2.parquet", second_commands, COMMANDS)
    streamed = sorted(r["reading_id"] for r in jobs.streaming_timed_gate(spark, root, out).collect())
    put(whole, "readings.parquet", first_readings + second_readings, READINGS)
    put(whole, "gate_commands.parquet", first_commands + second_commands, COMMANDS)
    table = sorted(r["reading_id"] for r in readings.timed_gate(spark, whole).collect())
    assert streamed == table == [2, 3, 4, 5, 7]


def test_joins_keep_pairs_of_actions_behind_the_watermark(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    hour = 3_600_000
    put(root, "user_actions.parquet", [(1, "u", "browse", 1000), (2, "u", "click", 5 * hour), (3, "u", "browse", 5 * hour)], ACTIONS)
    for job in (jobs.streaming_interval_join, jobs.streaming_window_join):
        assert as_set(job(spark, root, f"{out}/{job.__name__}"), ["click_id", "browse_id"]) == [(2, 3)]
    put(root, "user_actions-2.parquet", [(4, "u", "click", 2000), (5, "u", "browse", 1500), (2, "u", "click", 5 * hour)], ACTIONS)
    for job in (jobs.streaming_interval_join, jobs.streaming_window_join):
        assert as_set(job(spark, root, f"{out}/{job.__name__}"), ["click_id", "browse_id"]) == [(2, 3), (4, 1), (4, 5)]


def test_running_counts_go_on_after_a_restart(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    columns = ["line_id", "pos", "word", "n"]
    put(root, "text_lines.parquet", [(5, "tap-01", BASE, "a b a"), (7, "tap-01", BASE, ""), (8, "tap-02", BASE, "  ")], TEXT)
    first = as_set(jobs.streaming_word_running_count(spark, root, out), columns)
    assert first == [(5, 0, "a", 1), (5, 1, "b", 1), (5, 2, "a", 2), (7, 0, "", 1)]
    put(root, "text_lines-2.parquet", [(2, "tap-01", BASE, "a  c"), (1, "tap-03", BASE, "a")], TEXT)
    second = as_set(jobs.streaming_word_running_count(spark, root, out), columns)
    assert second == sorted([*first, (1, 0, "a", 3), (2, 0, "a", 4), (2, 1, "", 2), (2, 2, "c", 1)])
    put(root, "text_lines-3.parquet", [(9, "tap-01", BASE, "b")], TEXT)
    assert (9, 0, "b", 2) in as_set(jobs.streaming_word_running_count(spark, root, out), columns)


def test_trends_take_late_readings_in(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    hour = 3_600_000
    row = lambda i, ms, value: (i, "a", ms, value, BASE + dt.timedelta(hours=i))
    parts = [[row(1, 60_000, 1.0), row(2, hour, 5.0), row(3, hour, 7.0)], [row(4, 120_000, 2.0), row(1, 60_000, 1.0)], [row(5, 0, 3.0), row(6, 1, float("inf"))]]
    trends = []
    for i, part in enumerate(parts):
        put(root, f"readings-{i}.parquet", part, READINGS)
        trends.append({r.window_start.hour: (r.n, r.trend) for r in jobs.streaming_temp_trend(spark, root, out).collect()})
    assert trends == [{0: (1, None), 1: (2, None)}, {0: (2, 60.0), 1: (2, None)}, {0: (3, -30.0), 1: (2, None)}]


def test_trends_read_back_sums_of_earlier_batches_only(spark, scratch_dir, monkeypatch):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    read = []

    def spy(session, path, schema):
        read.append(path)
        return read_batches(session, path, schema)

    monkeypatch.setattr(jobs, "read_batches", spy)
    found = []
    for i, temperature in enumerate((1.0, 2.0)):
        put(root, f"readings-{i}.parquet", [(i, "a", i * 60_000, temperature, BASE)], READINGS)
        found.append((as_set(jobs.streaming_temp_trend(spark, root, out), ["n", "trend"]), read.count(f"{out}/sums")))
    assert found == [([(1, None)], 0), ([(2, 60.0)], 1)]


def test_first_batch_is_not_joined_with_earlier_ids(spark, scratch_dir):
    batch = spark.createDataFrame([(1, BASE), (1, BASE), (2, BASE)], "reading_id long, ingest_ts timestamp")
    found = []

    def sink(rows, batch_id):
        found.append((sorted(r.reading_id for r in rows.collect()), "Join" in rows._jdf.queryExecution().executedPlan().toString()))

    for batch_id in (0, 1, 0):
        each_unseen(sink, f"{scratch_dir}/out")(batch, batch_id)
    assert found == [([1, 2], False), ([], True), ([1, 2], True)]


def test_later_batches_are_not_moved_again_to_find_repeats(spark, scratch_dir):
    later = BASE + dt.timedelta(hours=3)
    first = [(1, BASE), (2, BASE), (3, later), (40, BASE), (None, BASE), (5, None)]
    # Id 3 comes again in another hour, and rows without an id or a time match none.
    second = [(1, BASE), (3, BASE), (3, BASE), (4, later), (None, BASE), (5, None)]
    found, plans = [], []

    def sink(rows, batch_id):
        found.append(sorted((r.reading_id or 0 for r in rows.collect())))
        plans.append(rows._jdf.queryExecution().executedPlan().toString())

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for batch_id, rows in enumerate((first, second, [(None, BASE)])):
            batch = spark.createDataFrame(rows, "reading_id long, ingest_ts timestamp")
            each_unseen(sink, f"{scratch_dir}/out")(batch, batch_id)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == [[0, 1, 2, 3, 5, 40], [0, 3, 4, 5], [0]]
    assert "SortMergeJoin" in plans[1] and "hashpartitioning(arrival_hour" not in plans[1]
    assert "GreaterThanOrEqual(reading_id,1), LessThanOrEqual(reading_id,5)" in plans[1]


def test_repeats_are_known_from_the_hour_of_arrival_alone(spark, scratch_dir):
    times = [BASE, BASE + dt.timedelta(minutes=59), dt.datetime(1969, 12, 31, 23, 30, tzinfo=UTC), None]
    batch = spark.createDataFrame(list(enumerate(times)), "reading_id long, ingest_ts timestamp")
    narrow = batch.union(batch).select("reading_id", arrival_hour())
    found = []
    for batch_id, rows in enumerate((batch, narrow)):
        each_unseen(lambda fresh, _: found.append(sorted(r.reading_id for r in fresh.collect())), f"{scratch_dir}/out")(rows, batch_id)
    # A reading without an arrival time has no hour to be looked up in.
    assert found == [[0, 1, 2, 3], [3]]


def test_live_aggregates_carry_only_what_they_need(spark, scratch_dir, monkeypatch):
    put(f"{scratch_dir}/in", "readings.parquet", [(1, "a", 1000, 20.0, BASE), (1, "a", 1000, 20.0, BASE), (2, None, None, None, BASE)], READINGS)
    carried = {}

    def spy(fn, out):
        return each_unseen(lambda rows, i: (carried.update({out: set(rows.columns)}), fn(rows, i)), out)

    monkeypatch.setattr(jobs, "each_unseen", spy)
    for job in (jobs.streaming_sensor_min_state, jobs.streaming_tumbling_avg, jobs.streaming_temp_trend):
        assert job(spark, f"{scratch_dir}/in", f"{scratch_dir}/{job.__name__}").count() == 1
    assert carried == {
        f"{scratch_dir}/streaming_sensor_min_state": {"reading_id", "sensor_id", "temperature", "arrival_hour"},
        f"{scratch_dir}/streaming_tumbling_avg": {"reading_id", "sensor_id", "ts_ms", "temperature", "arrival_hour"},
        f"{scratch_dir}/streaming_temp_trend": {"reading_id", "sensor_id", "ts_ms", "temperature", "arrival_hour"},
    }
