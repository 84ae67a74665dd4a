"""Small hand-built cases with known answers, run through the jobs end to end.

Each test writes tiny tables (with the declared schemas) into a scratch folder and calls
the job on that folder. Times are seconds unless a name says milliseconds.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from eventlens.functions.text import line_tokens
from eventlens.operators import joins
from eventlens.plans import actions, events, readings, text
from eventlens.sources.tables import SCHEMAS

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def secs(ts: dt.datetime | None) -> float | None:
    """Epoch seconds of a collected timestamp (naive values are UTC in the UTC session)."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.timestamp()


def write_tables(spark, root: str, **tables) -> str:
    os.makedirs(root, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet"
        )
    return root


def event_rows(times, channel="sec-a", key="a"):
    """Lines "<key> <time>" arriving one second apart in the given order."""
    return [(i + 1, channel, at(i), f"{key} {t}") for i, t in enumerate(times)]


def test_tokens_keep_leading_and_inner_empties(spark):
    df = spark.createDataFrame(
        [("a  b ",), (" a",), ("",), ("  ",), ("x\ty z\r\n",), ("\x0bq\x0c",)], "v string"
    )
    got = [r[0] for r in df.select(line_tokens("v")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x", "y z"], ["", "q"]]


def test_parse_event_lines_routes_bad_lines(spark, scratch_dir):
    lines = ["a 1", "a 1 x", "a", "a x", "a  1", "a +2", "a -3", "a 1.5", "a\t1", "a 1\r", "",
             "a 99999999999999999999", " a 1"]
    root = write_tables(spark, f"{scratch_dir}/t", event_lines=[
        (i + 1, "sec-a", at(i), line) for i, line in enumerate(lines)
    ])
    out = f"{scratch_dir}/out"
    got = {r["line_id"]: (r["key"], secs(r["ts"])) for r in events.parse_event_lines(spark, root, out).collect()}
    assert got == {1: ("a", 1.0), 2: ("a", 1.0), 6: ("a", 2.0), 7: ("a", -3.0)}
    rejected = {r["line_id"] for r in events.rejected_event_lines(spark, out).collect()}
    assert rejected == {3, 4, 5, 8, 9, 10, 11, 12, 13}


def test_freezing_alarm_threshold(spark, scratch_dir):
    rows = [(i + 1, "s", 1000 * i, t, at(i)) for i, t in enumerate([31.9, 32.0, 32.1, float("nan"), None, -999.0])]
    root = write_tables(spark, f"{scratch_dir}/t", readings=rows)
    out = f"{scratch_dir}/out"
    got = {r["reading_id"]: r["is_alarm"] for r in readings.freezing_alarm(spark, root, out).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True}
    assert readings.freezing_alarm_ids(spark, out).count() == 2


def test_interval_join_bounds_inclusive(spark):
    clicks = spark.createDataFrame([("u", 1, 3_600_000)], "user_id string, click_id long, click_ms long")
    browses = spark.createDataFrame(
        [("u", i, s * 1000) for i, s in enumerate([2999, 3000, 3600, 3601])],
        "user_id string, browse_id long, browse_ms long",
    )
    got = sorted(r["browse_ms"] for r in joins.interval_join(
        clicks, browses, ["user_id"], "click_ms", "browse_ms", -600_000, 0, bucket_ms=7_000
    ).collect())
    assert got == [3_000_000, 3_600_000]


def test_window_join_pairs_within_window(spark, scratch_dir):
    rows = []
    for i, (user, action, s) in enumerate(
        [("a", "click", 1), ("a", "click", 2), ("b", "click", 3), ("b", "click", 4),
         ("a", "browse", 1), ("a", "browse", 2), ("b", "browse", 3), ("b", "browse", 4),
         ("a", "browse", 10), ("a", "Click", 2)]
    ):
        rows.append((i + 1, user, action, s * 1000))
    root = write_tables(spark, f"{scratch_dir}/t", user_actions=rows)
    assert actions.action_window_join(spark, root).count() == 8


def test_timed_gate_any_expiry_closes(spark, scratch_dir):
    readings_rows = [(i + 1, "a", int(s * 1000), 20.0, at(s)) for i, s in enumerate([0.5, 1, 10, 11, 12])]
    commands = [(1, "a", 1000, 10_000), (2, "a", 5000, 10_000), (3, "a", 0, -5), (4, "b", 0, 99_000)]
    root = write_tables(spark, f"{scratch_dir}/t", readings=readings_rows, gate_commands=commands)
    got = sorted(r["reading_id"] for r in readings.timed_gate(spark, root).collect())
    assert got == [2, 3]


def test_running_reduce_placeholder_time(spark, scratch_dir):
    rows = [(1, "a", 1000, 5.0, at(1)), (2, "a", 2000, 7.0, at(2)), (3, "a", 3000, 3.0, at(3))]
    root = write_tables(spark, f"{scratch_dir}/t", readings=rows)
    got = sorted((r["reading_id"], r["ts_ms"], r["temperature"]) for r in readings.sensor_running_reduce(spark, root).collect())
    assert got == [(1, 1000, 5.0), (2, 0, 5.0), (3, 0, 3.0)]


def test_sliding_and_tumbling_windows(spark, scratch_dir):
    rows = [(1, "a", 11_000, 5.0, at(1)), (2, "a", 16_000, 3.0, at(2))]
    root = write_tables(spark, f"{scratch_dir}/t", readings=rows)
    got = sorted((secs(r["window_start"]), r["min_temp"]) for r in readings.sliding_min_temp(spark, root).collect())
    assert got == [(5.0, 5.0), (10.0, 3.0), (15.0, 3.0)]

    rows = [(1, "a", 1000, -4.0, at(1)), (2, "a", 4000, -2.0, at(2)), (3, "a", 5000, 9.0, at(3))]
    root = write_tables(spark, f"{scratch_dir}/t2", readings=rows)
    avg = sorted((r["window_end"], r["avg_temp"]) for r in readings.tumbling_avg_temp(spark, root).collect())
    assert [a for _, a in avg] == [-3.0, 9.0]
    mm = sorted((r["window_end"], r["min_temp"], r["max_temp"]) for r in readings.tumbling_min_max_temp(spark, root).collect())
    assert [(a, b) for _, a, b in mm] == [(-4.0, -2.0), (9.0, 9.0)]


@pytest.mark.parametrize("job,expected", [
    (events.event_time_window_count, [3, 2, 1]),
    (events.custom_watermark_window_count, [4, 2, 1]),
])
def test_watermark_window_counts(spark, scratch_dir, job, expected):
    root = write_tables(spark, f"{scratch_dir}/t", event_lines=event_rows([1, 2, 12, 3, 15, 4, 25]))
    got = [r["n"] for r in job(spark, root).orderBy("window_start").collect()]
    assert got == expected


def test_union_watermark_is_least_of_feeds(spark, scratch_dir):
    feeds = [("sec-a", 10), ("sec-b", 1), ("sec-a", 20), ("sec-b", 5), ("sec-a", 30)]
    root = write_tables(spark, f"{scratch_dir}/t", event_lines=[
        (i + 1, ch, at(i), f"k {t}") for i, (ch, t) in enumerate(feeds)
    ])
    got = [secs(r["watermark"]) for r in events.union_watermark_per_row(spark, root).orderBy("line_id").collect()]
    ms = [None if w is None else round(w * 1000) for w in got]
    assert ms == [None, None, 999, 999, 4999]


def test_late_row_and_window_split(spark, scratch_dir):
    root = write_tables(spark, f"{scratch_dir}/t", event_lines=event_rows([1, 8, 2, 10, 9, 11]))
    late = sorted(r["line_id"] for r in events.late_row_split(spark, root, f"{scratch_dir}/o1").collect() if r["is_late"])
    assert late == [3, 5]
    out = f"{scratch_dir}/o2"
    counts = [r["n"] for r in events.late_window_split(spark, root, out).orderBy("window_start").collect()]
    assert counts == [3, 2]
    assert [r["line_id"] for r in spark.read.parquet(f"{out}/late").collect()] == [5]


def test_allowed_lateness_first_and_updates(spark, scratch_dir):
    seq = [("a", 1), ("a", 2), ("a", 10), ("a", 3), ("b", 4), ("a", 15), ("a", 4)]
    root = write_tables(spark, f"{scratch_dir}/t", event_lines=[
        (i + 1, "sec-a", at(i), f"{k} {t}") for i, (k, t) in enumerate(seq)
    ])
    got = sorted(
        (r["key"], secs(r["window_start"]), r["n"], r["is_update"])
        for r in events.allowed_lateness_counts(spark, root).collect()
    )
    assert got == [
        ("a", 0.0, 2, False), ("a", 0.0, 3, True), ("a", 10.0, 1, False), ("a", 15.0, 1, False),
        ("b", 0.0, 1, False),
    ]
    upserted = sorted((r["key"], r["n"]) for r in events.window_count_upsert(spark, root, f"{scratch_dir}/u").collect())
    assert upserted == [("a", 1), ("a", 1), ("a", 3), ("b", 1)]


def test_early_counts_event_time(spark, scratch_dir):
    times_ms = [1234, 1500, 2500, 7000, 12000]
    root = write_tables(spark, f"{scratch_dir}/t", event_lines=event_rows(times_ms, channel="ms-a"))
    rows = events.early_counts_event_time(spark, root).collect()
    first = sorted((r["tick_id"] or 99, r["n"], r["is_final"]) for r in rows if secs(r["window_start"]) == 0)
    second = sorted((r["tick_id"] or 99, r["n"], r["is_final"]) for r in rows if secs(r["window_start"]) == 10)
    assert first == [(1, 1, False), (3, 3, False), (4, 4, False), (5, 4, False), (99, 4, True)]
    assert second == [(5, 1, False), (99, 1, True)]


def test_early_counts_clock(spark, scratch_dir):
    rows = [(1, "sn-core-01", 0, 1.0, at(6.5)), (2, "sn-core-01", 0, 1.0, at(8.2))]
    root = write_tables(spark, f"{scratch_dir}/t", readings=rows)
    got = sorted((secs(r["emit_ts"]), r["n"], r["is_final"]) for r in readings.early_counts_clock(spark, root).collect())
    t0 = BASE.timestamp()
    assert got == [(t0 + 7, 1, False), (t0 + 8, 1, False), (t0 + 9, 2, False), (t0 + 10, 2, True)]


def test_followups_one_per_key_and_instant(spark, scratch_dir):
    root = write_tables(spark, f"{scratch_dir}/t", event_lines=event_rows([1, 1, 5]))
    got = sorted(secs(r["fire_ts"]) for r in events.event_followups(spark, root).collect())
    assert got == [11.0, 15.0]


@pytest.mark.parametrize("zero_resets,expected", [(True, [2300, 4700]), (False, [2300, 4400])])
def test_rising_alert_case(spark, zero_resets, expected):
    from eventlens.operators.timers import rising_alerts

    pairs = [(1000, 10), (1300, 11), (1600, 11), (1900, 12), (2500, 13), (2800, 9), (3100, 0), (3400, 5), (3700, 6)]
    df = spark.createDataFrame(
        [("a", t, i, float(v)) for i, (t, v) in enumerate(pairs)], "k string, t long, id long, v double"
    )
    got = sorted(r["alert_ms"] for r in rising_alerts(df, "k", "t", "v", "id", 1000, zero_resets).collect())
    assert got == expected


def test_periodic_count_case(spark):
    from eventlens.operators.timers import periodic_counts

    df = spark.createDataFrame([("a", s * 1000, i) for i, s in enumerate([1, 4, 9, 13, 23])], "k string, t long, id long")
    got = sorted((r["fire_ms"], r["n"]) for r in periodic_counts(df, "k", "t", "id", 10_000).collect())
    assert got == [(11_000, 3), (23_000, 4), (33_000, 5)]


def test_word_counts_case_sensitive(spark, scratch_dir):
    lines = ["hello world", "hello world", "hello world", "Hello  hello", ""]
    root = write_tables(spark, f"{scratch_dir}/t", text_lines=[
        (i + 1, "tap-01", at(i), v) for i, v in enumerate(lines)
    ])
    totals = {r["word"]: r["n"] for r in text.word_count_totals(spark, root).collect()}
    assert totals == {"hello": 4, "world": 3, "Hello": 1, "": 2}
    running = [(r["word"], r["n"]) for r in text.batch_word_running_count(spark, root).orderBy("line_id", "pos").collect()]
    assert running[:6] == [("hello", 1), ("world", 1), ("hello", 2), ("world", 2), ("hello", 3), ("world", 3)]
    assert running[-1] == ("", 2)


def test_nan_ordering_in_window_aggregates(spark, scratch_dir):
    rows = [(1, "a", 1000, float("nan"), at(1)), (2, "a", 2000, 3.0, at(2)), (3, "a", 3000, None, at(3))]
    root = write_tables(spark, f"{scratch_dir}/t", readings=rows)
    r = readings.tumbling_min_max_temp(spark, root).collect()[0]
    assert r["min_temp"] == 3.0 and math.isnan(r["max_temp"])
    assert math.isnan(readings.tumbling_avg_temp(spark, root).collect()[0]["avg_temp"])


def test_parse_takes_every_time_a_timestamp_holds(spark, scratch_dir):
    last = 9_223_372_036_854_775
    lines = [("sec-a", f"k {last // 1000}"), ("sec-b", "k 9000000000000000"), ("ms-a", f"k {last}"), ("ms-a", f"k {last + 1}"),
             ("ms-a", f"k -{last}"), ("ms-a", "k 1772409600000")]
    rows = [(i, c, at(i), line) for i, (c, line) in enumerate(lines)]
    root = write_tables(spark, scratch_dir + "/in", event_lines=rows)
    parsed = events.parse_event_lines(spark, root, scratch_dir + "/out").selectExpr("line_id", "unix_millis(ts)").collect()
    assert {tuple(r) for r in parsed} == {(0, last // 1000 * 1000), (2, last), (4, -last), (5, 1772409600000)}
    counts = events.event_time_window_count(spark, root)
    assert counts.selectExpr("sum(n)").first()[0] == 2


def test_outputs_that_receive_no_rows_are_empty(spark, scratch_dir):
    on_time = write_tables(spark, scratch_dir + "/a", event_lines=event_rows([1, 2, 3]))
    assert events.late_row_split(spark, on_time).where("is_late").count() == 0
    assert events.late_row_split(spark, on_time).count() == 3
    events.parse_event_lines(spark, on_time, scratch_dir + "/parsed")
    assert events.rejected_event_lines(spark, scratch_dir + "/parsed").count() == 0
    no_events = write_tables(spark, scratch_dir + "/b", event_lines=[(1, "sec-a", at(0), "bad")])
    assert events.parse_event_lines(spark, no_events).count() == 0
    assert events.late_row_split(spark, no_events).count() == 0


def early_model(times, size=10):
    """Early and final counts by the rule, row by row (times in seconds, one key, all in order of arrival)."""
    out, counts, before, ticks = [], {}, None, 0
    for i, t in enumerate(times):
        after = t if before is None else max(before, t)
        start = t - t % size
        if before is None or (start + size) * 1000 - 1 > before * 1000 - 1:
            counts[start] = counts.get(start, 0) + 1
        wm_before = None if before is None else before * 1000 - 1
        if before is None or (after * 1000 - 1) // 1000 > wm_before // 1000:
            for s, n in counts.items():
                if wm_before is None or (wm_before // 1000 + 1) < s + size:
                    out.append((s, i + 1, n, False))
        before = after
    return sorted(out) + sorted((s, None, n, True) for s, n in counts.items())


@pytest.mark.parametrize(
    "times",
    [[0, 5, 100_000_000_000, 7, 100_000_000_003], [1_772_409_600, 1_772_409_603, 12, 1_772_409_611, 1_772_409_605], [3, 90_000, 90_001, 90_015]],
)
def test_early_counts_with_far_apart_times(spark, scratch_dir, times):
    root = write_tables(spark, scratch_dir + "/in", event_lines=event_rows(times))
    found = events.early_counts_event_time(spark, root).selectExpr("unix_seconds(window_start)", "tick_id", "n", "is_final")
    early, final = [], []
    for r in found.collect():
        (final if r[3] else early).append(tuple(r))
    assert sorted(early) + sorted(final) == early_model(times)
