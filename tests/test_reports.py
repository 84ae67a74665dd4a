"""Reports whose rules SQL states badly, against plain Python over the whole tables."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from eventlens.plans import readings, reports

DAY_MS = 86_400_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_commands_cut_short(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    commands = defaultdict(list)
    for name in ("gate_commands", "controller_commands"):
        for r in spark.read.parquet(f"{root}/{name}.parquet").where("duration_ms > 0").collect():
            commands[r.sensor_id].append((r.ts_ms, r.ts_ms + r.duration_ms, r.command_id))
    expected = []
    for sensor, own in commands.items():
        timers, opens = sorted(due for _, due, _ in own), {t for t, _, _ in own}
        edges = sorted(opens | set(timers))
        for t, due, number in own:
            cut = timers[bisect_right(timers, t)]
            if cut < due and any(d == cut and s <= t for s, d, _ in own):
                inside = edges[bisect_left(edges, cut) : bisect_left(edges, due) + 1]
                lost = sum(b - a for a, b in zip(inside, inside[1:]) if a not in opens)
                expected.append((number, sensor, t, due, cut, due - cut, lost))
    found = reports.command_cut_short_report(spark, root).selectExpr(
        "command_id", "sensor_id", "unix_millis(ts)", "unix_millis(due_ts)", "unix_millis(cut_ts)", "remaining_ms", "lost_ms"
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert expected or folder == "odd"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_health(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{root}/readings.parquet").where("sensor_id is not null and ts_ms is not null").collect()
    once, copies = {}, defaultdict(int)
    for r in rows:
        copies[r.sensor_id, r.ts_ms // DAY_MS] += r.reading_id in once
        once[r.reading_id] = r
    days, previous = defaultdict(lambda: [0, 0, 0, None]), {}
    for r in sorted(once.values(), key=lambda r: (r.ts_ms, r.reading_id)):
        day = days[r.sensor_id, r.ts_ms // DAY_MS]
        missing = r.temperature is None or r.temperature != r.temperature
        day[0] += 1
        day[1] += missing
        day[2] += not missing and r.temperature < 32
        if r.sensor_id in previous:
            day[3] = max(day[3] or 0, r.ts_ms - previous[r.sensor_id])
        previous[r.sensor_id] = r.ts_ms
    alerts = defaultdict(int)
    for sensor, ms in readings.rising_temp_alert(spark, root).selectExpr("sensor_id", "unix_millis(alert_ts)").collect():
        alerts[sensor, (ms - 1000) // DAY_MS] += 1
    expected = {(*k, n, copies[k], missing, cold, alerts[k], silence) for k, (n, missing, cold, silence) in days.items()}
    found = reports.sensor_daily_health(spark, root).selectExpr(
        "sensor_id", "unix_date(day)", "n", "n_copies", "n_no_value", "n_freezing", "n_alerts", "longest_silence_ms"
    )
    assert set(map(tuple, found.collect())) == expected
