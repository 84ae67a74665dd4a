"""Jobs without SQL, checked on the sf0.01 tables against a row-by-row Python replay."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from eventlens.plans import readings, text
from eventlens.streaming import jobs
from tests.test_operators import brute_periodic, brute_rising


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def raw(root):
    """Readings with null and NaN temperatures kept apart (pandas would merge them)."""
    table = pq.read_table(os.path.join(root, "readings.parquet"))
    frame = table.to_pandas()
    frame["temp_is_null"] = table.column("temperature").is_null().to_numpy(zero_copy_only=False)
    return frame


def _epoch_ms(ts) -> int:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return int(ts.value // 1_000_000)


def test_rising_alerts_match_replay_on_table(spark, root, raw):
    rows = raw[~raw["temp_is_null"]].dropna(subset=["sensor_id", "ts_ms"]).drop_duplicates("reading_id")
    rows = rows.astype({"ts_ms": "int64"})
    want = []
    for sensor, grp in rows.sort_values(["ts_ms", "reading_id"]).groupby("sensor_id", sort=False):
        want += [(sensor, a) for a in brute_rising(list(zip(grp["ts_ms"], grp["temperature"])), 1000)]
    got = [(r["sensor_id"], _epoch_ms(r["alert_ts"])) for r in readings.rising_temp_alert(spark, root).collect()]
    assert Counter(got) == Counter(want)
    per_hour = Counter((s, a - a % 3_600_000) for s, a in want)
    hourly = {
        (r["sensor_id"], _epoch_ms(r["hour_start"])): r["n_alerts"]
        for r in readings.rising_alerts_per_hour(spark, root).collect()
    }
    assert hourly == dict(per_hour)


def test_periodic_count_matches_replay_on_table(spark, root, raw):
    rows = raw[raw["sensor_id"] == "sn-core-01"].drop_duplicates("reading_id")
    us = (rows["ingest_ts"].astype("int64") // 1000 if rows["ingest_ts"].dt.unit == "ns"
          else rows["ingest_ts"].astype("int64"))
    rows = rows.assign(us=us).sort_values(["us", "reading_id"])
    want = brute_periodic(rows["us"].tolist(), 10_000_000)
    got = sorted(
        (int(pd.Timestamp(r["fire_ts"]).tz_localize("UTC").value // 1000) if pd.Timestamp(r["fire_ts"]).tzinfo is None
         else int(pd.Timestamp(r["fire_ts"]).value // 1000), r["n"])
        for r in jobs.periodic_count_resumable(spark, root).collect()
    )
    assert got == want


def test_streaming_gate_equals_table_gate(spark, root):
    table = sorted(r["reading_id"] for r in readings.timed_gate(spark, root).collect())
    stream = sorted(r["reading_id"] for r in jobs.streaming_timed_gate(spark, root).collect())
    assert stream == table


def test_task_context_map_tags_every_line(spark, root):
    got = text.task_context_map(spark, root).collect()
    assert len(got) == len({r["line_id"] for r in got}) == 2000
    assert all(r["task"] for r in got)
