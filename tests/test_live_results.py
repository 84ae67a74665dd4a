"""Live results: each reaches its sink once, in the micro-batch that causes it, also across a restart."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from eventlens.plans import events, readings
from eventlens.streaming import jobs
from tests.test_streaming import BASE, COMMANDS, READINGS, put

LINES = pa.schema([
    ("line_id", pa.int64()), ("channel", pa.string()), ("received_ts", pa.timestamp("us", tz="UTC")), ("line", pa.string()),
])
START_MS = int(BASE.timestamp() * 1000)


@pytest.fixture()
def live(spark):
    """Run jobs live; the fixture is a function that waits until everything present is processed."""

    def settle() -> None:
        for _ in range(2):  # one stream may follow another's output
            for query in spark.streams.active:
                query.processAllAvailable()

    def stop() -> None:
        for query in spark.streams.active:
            query.stop()

    settle.stop = stop
    spark.conf.set("eventlens.streaming.triggerInterval", "100 milliseconds")
    yield settle
    stop()
    spark.conf.unset("eventlens.streaming.triggerInterval")


def lines(first_id: int, *seconds: float) -> list[tuple]:
    return [(first_id + i, "ms-a", BASE + dt.timedelta(seconds=first_id + i), f"k {START_MS + int(s * 1000)}") for i, s in enumerate(seconds)]


def test_window_results_arise_once(spark, scratch_dir, live):
    root, out, whole = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/whole"
    parts = [lines(1, 1, 2), lines(10, 11, 3, 4), lines(20, 14.998, 1, 30), lines(30, 2, 31, 60)]
    written = []

    def results() -> list[tuple]:
        live()
        return sorted((r.window_start.second, r.n, r.is_update) for r in spark.read.parquet(f"{out}/results").collect())

    put(root, "event_lines.parquet", parts[0], LINES)
    jobs.streaming_allowed_lateness(spark, root, out)
    written.append(results())
    put(root, "event_lines-2.parquet", parts[1], LINES)
    written.append(results())
    live.stop()
    put(root, "event_lines-3.parquet", parts[2], LINES)
    jobs.streaming_allowed_lateness(spark, root, out)
    written.append(results())
    put(root, "event_lines-4.parquet", parts[3], LINES)
    written.append(results())
    # The two events at 3 and 4 s come after the watermark has passed their window's end.
    first = [(0, 2, False), (0, 3, True), (0, 4, True)]
    assert written[0] == [] and written[1] == first
    assert written[2] == sorted([*first, (0, 5, True), (10, 2, False)])
    put(whole, "event_lines.parquet", [row for part in parts for row in part], LINES)
    table = sorted((r.window_start.second, r.n, r.is_update) for r in events.allowed_lateness_counts(spark, whole).collect())
    # Only the last window is still open.
    assert written[3] == [r for r in table if r[:2] != (0, 1) or r in written[3]]


def test_open_windows_report_every_second_until_they_close(spark, scratch_dir, live):
    root, out, whole = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/whole"
    # The second batch has no row of the window from 0 to 10 s, which is open; the third has no valid line.
    parts = [lines(1, 1, 2.5), lines(10, 12, 3, 4, 15), [(20, "ms-a", BASE, "k")], lines(30, 15.5, 16.2), lines(40, 21, 22)]
    parts[1][0] = (10, "ms-a", BASE + dt.timedelta(seconds=10), f"other {START_MS + 4100}")
    result = lambda df: sorted((r.key, r.window_start.second, r.is_final, r.tick_id or 0, r.n) for r in df.collect())
    seen = []
    for i, part in enumerate(parts):
        put(root, f"event_lines-{i}.parquet", part, LINES)
        jobs.streaming_early_counts(spark, root, out)
        live()
        live.stop()
        seen.append(result(spark.read.parquet(f"{out}/results")))
    assert ("k", 0, False, 10, 2) in seen[1] and seen[1] == seen[2]
    assert all(set(a) <= set(b) for a, b in zip(seen, seen[1:]))
    put(whole, "event_lines.parquet", [row for part in parts for row in part], LINES)
    table = result(events.early_counts_event_time(spark, whole))
    assert seen[-1] == [r for r in table if r[:3] != ("k", 20, True)] and len(table) == len(seen[-1]) + 1


def test_late_events_reach_their_sink_with_every_batch(spark, scratch_dir, live):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    put(root, "event_lines.parquet", lines(1, 5, 4, 6), LINES)
    jobs.streaming_late_row_split(spark, root, out)
    late = lambda: sorted(r.line_id for r in spark.read.parquet(f"{out}/late").collect())
    live()
    assert late() == [2]
    put(root, "event_lines-2.parquet", lines(10, 1, 7, 6), LINES)
    live()
    assert late() == [2, 10, 12]


def test_alerts_are_raised_when_their_second_has_passed(spark, scratch_dir, live):
    root, out, whole = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/whole"
    row = lambda i, s, v: (i, "a", START_MS + int(s * 1000), float(v), BASE + dt.timedelta(seconds=s))
    # Up at 1.2 s and down in time; up at 5 s and steady; up at 70 s, with the fall delivered late.
    parts = [
        [row(1, 1, 5), row(2, 1.2, 6), row(4, 5, 7), row(4, 5, 7), row(5, 7, 7)],
        [row(3, 1.9, 4), row(6, 70, 9), row(8, 75, 1)],
        [row(7, 70.5, 1), row(9, 200, 1)],
    ]
    alerts = lambda: sorted(r.alert_ts for r in spark.read.parquet(f"{out}/alerts").collect())
    put(root, "readings.parquet", parts[0], READINGS)
    jobs.streaming_rising_alert(spark, root, out)
    live()
    assert alerts() == []
    put(root, "readings-2.parquet", parts[1], READINGS)
    live()
    live.stop()
    found = alerts()
    put(root, "readings-3.parquet", parts[2], READINGS)
    jobs.streaming_rising_alert(spark, root, out)
    live()
    put(whole, "readings.parquet", [r for part in parts for r in part], READINGS)
    assert found == alerts() == [r.alert_ts for r in readings.rising_temp_alert(spark, whole).collect()]
    assert len(found) == 1


def test_readings_pass_the_gate_once(spark, scratch_dir, live):
    root, out, whole = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/whole"
    row = lambda i, s, sensor="a": (i, sensor, START_MS + int(s * 1000), 20.0, BASE + dt.timedelta(seconds=i))
    order = lambda i, s, length, sensor="a": (i, sensor, START_MS + int(s * 1000), length)
    read = [
        [row(1, 0.5), row(2, 1), row(2, 1), row(3, 6), row(4, 11), row(5, 2, "b"), (6, None, START_MS, 1.0, BASE)],
        [row(7, 14), row(8, 16), row(2, 1), row(9, 100, "c")],
        [row(10, 3), row(11, 0), row(12, 15), row(13, 300, "c"), row(14, 301)],
    ]
    # The command at 12 s comes after readings that it lets pass, but before the watermark.
    orders = [[order(1, 1, 10_000), order(2, 1, 0, "b")], [order(3, 12, 3000), order(4, 13, -1)], [order(5, 290, 60_000)]]
    passed = lambda: sorted(r.reading_id for r in spark.read.parquet(f"{out}/passed").collect())
    for i in range(3):
        put(root, f"readings-{i}.parquet", read[i], READINGS)
        put(root, f"gate_commands-{i}.parquet", orders[i], COMMANDS)
        jobs.streaming_timed_gate(spark, root, out)
        live()
        assert passed() == [[], [2, 3, 7], [2, 3, 7, 10]][i]
        live.stop()
    put(root, "readings-3.parquet", [row(15, 400, "c")], READINGS)
    jobs.streaming_timed_gate(spark, root, out)
    live()
    put(whole, "readings.parquet", [r for part in read for r in part], READINGS)
    put(whole, "gate_commands.parquet", [c for part in orders for c in part], COMMANDS)
    assert passed() == sorted(r.reading_id for r in readings.timed_gate(spark, whole).collect()) == [2, 3, 7, 10, 14]
