"""Streaming jobs against their table forms, over a table of part files in several deliveries."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventlens.plans import actions, events, readings, text
from eventlens.streaming import jobs

ARRIVAL = {"readings": "ingest_ts", "event_lines": "received_ts", "text_lines": "received_ts", "gate_commands": "ts_ms",
           "user_actions": "ts_ms"}
# Job, its table form, and how many results may still be pending when the input ends.
PAIRS = [
    (jobs.streaming_readings_ingest, readings.readings_ingest, 0),
    (jobs.streaming_freezing_alarm, readings.freezing_alarm, 0),
    (jobs.streaming_parse_event_lines, events.parse_event_lines, 0),
    (jobs.streaming_word_count_totals, text.word_count_totals, 0),
    (jobs.streaming_word_running_count, text.batch_word_running_count, 0),
    (jobs.streaming_tumbling_avg, readings.tumbling_avg_temp, 0),
    (jobs.streaming_event_window_count, events.event_time_window_count, 40),
    (jobs.streaming_allowed_lateness, events.allowed_lateness_counts, 40),
    (jobs.streaming_early_counts, events.early_counts_event_time, 40),
    (jobs.streaming_early_counts_clock, readings.early_counts_clock, 12),
    (jobs.streaming_event_followups, events.event_followups, 40),
    (jobs.streaming_arrival_followups, events.arrival_followups, 40),
    (jobs.streaming_union_watermark, events.union_watermark_per_row, 0),
    (jobs.streaming_late_row_split, events.late_row_split, 0),
    (jobs.streaming_late_window_split, events.late_window_split, 0),
    (jobs.streaming_rising_alert, readings.rising_temp_alert, 5),
    (jobs.streaming_periodic_count, readings.periodic_count, 1),
    (jobs.periodic_count_resumable, readings.periodic_count, 0),
    (jobs.streaming_timed_gate, readings.timed_gate, 0),
    (jobs.streaming_interval_join, actions.click_browse_interval_join, 0),
    (jobs.streaming_window_join, actions.action_window_join, 0),
]


@pytest.fixture(scope="module")
def deliveries(data_dir):
    """A folder of tables as part files: two at first, and a function that adds the third."""
    root = tempfile.mkdtemp(prefix="eventlens-parts-")
    parts = {}
    for name, order in ARRIVAL.items():
        table = pq.read_table(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        table = table.take(pc.sort_indices(table, [(order, "ascending")]))
        size = -(-table.num_rows // 3)
        parts[name] = [table.slice(i * size, size) for i in range(3)]

    def deliver(folder: str, numbers: tuple[int, ...]) -> str:
        for name, tables in parts.items():
            os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
            for i in numbers:
                pq.write_table(tables[i], f"{folder}/{name}.parquet/part-{i}.parquet")
        return folder

    return root, deliver


def rows(df) -> set[str]:
    found = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*sorted(df.columns)).collect()]
    assert len(found) == len(set(map(repr, found)))
    return set(map(repr, found))


@pytest.mark.parametrize("stream,table,pending", PAIRS, ids=lambda x: getattr(x, "__name__", None))
def test_stream_equals_table(spark, data_dir, deliveries, stream, table, pending):
    root, deliver = deliveries
    folder, out = f"{root}/{stream.__name__}/in", f"{root}/{stream.__name__}/out"
    stream(spark, deliver(folder, (0, 1)), out)
    got = rows(stream(spark, deliver(folder, (2,)), out))
    want = rows(table(spark, os.path.join(data_dir, "sf0.001")))
    assert got <= want and len(want) - len(got) <= pending


@pytest.mark.parametrize(
    "stream,table",
    [
        (jobs.streaming_readings_ingest, readings.readings_ingest),
        (jobs.streaming_tumbling_avg, readings.tumbling_avg_temp),
        (jobs.streaming_rising_alert, readings.rising_temp_alert),
    ],
)
def test_nothing_is_too_late(spark, data_dir, deliveries, stream, table):
    """The oldest readings come last, long after the newest."""
    root, deliver = deliveries
    folder, out = f"{root}/{stream.__name__}-late/in", f"{root}/{stream.__name__}-late/out"
    stream(spark, deliver(folder, (1, 2)), out)
    got = rows(stream(spark, deliver(folder, (0,)), out))
    want = rows(table(spark, os.path.join(data_dir, "sf0.001")))
    assert got <= want and len(want) - len(got) <= 5
