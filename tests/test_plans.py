"""Physical-plan checks: Column-only jobs stay in the JVM, filters and column pruning
reach the Parquet scan, and prefix scans do not shuffle their ranges a second time."""

from __future__ import annotations

import os
import re

import pytest

from eventlens.operators import windows
from eventlens.plans import actions, events, readings, reports, text


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = re.compile(r"MapInPandas|FlatMapGroupsInPandas|ArrowEvalPython|BatchEvalPython|PythonUDF")


@pytest.mark.parametrize("job", [
    readings.tumbling_avg_temp, readings.tumbling_min_max_temp, readings.sliding_min_temp,
    readings.sensor_window_profile, readings.alarm_counts_per_window, readings.timed_gate,
    events.event_time_window_count, events.allowed_lateness_counts, events.early_counts_event_time,
    text.word_count_totals, text.batch_word_running_count, actions.click_browse_interval_join,
    actions.action_window_join,
])
def test_column_jobs_have_no_python(spark, root, job):
    assert not PYTHON_NODES.search(plan(job(spark, root)))


def test_window_mean_reads_four_columns_and_shuffles_once(spark, root):
    p = plan(readings.tumbling_avg_temp(spark, root))
    assert "PushedFilters: [IsNotNull(sensor_id), IsNotNull(ts_ms)]" in p
    assert "ReadSchema: struct<reading_id:bigint,sensor_id:string,ts_ms:bigint,temperature:double>" in p
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1


def test_join_filters_reach_the_scan(spark, root):
    p = plan(actions.click_browse_interval_join(spark, root))
    assert "EqualTo(action,click)" in p and "EqualTo(action,browse)" in p


def test_prefix_scan_reads_its_ranges_without_reshuffling(spark, root):
    p = plan(events.ascending_watermark_per_row(spark, root))
    assert "Bucketed: true" in p or "bucketed" in p.lower()
    assert not re.search(r"Exchange hashpartitioning\(__range", p)


@pytest.mark.parametrize("job", [
    reports.time_weighted_avg_per_hour,
    readings.tumbling_avg_arrival_time,
    readings.tumbling_avg_temp,
    readings.alarm_counts_per_window,
    readings.sensor_window_profile,
])
def test_window_partitions_grow_in_number_with_the_input(spark, root, monkeypatch, job):
    monkeypatch.setattr(windows, "PARTITION_BYTES", 10_000)
    wanted = -(-os.path.getsize(f"{root}/readings.parquet") // 10_000)
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan(job(spark, root))) == [str(wanted)]


@pytest.mark.parametrize("job", [
    readings.tumbling_avg_arrival_time,
    readings.tumbling_avg_temp,
    readings.alarm_counts_per_window,
    readings.sensor_window_profile,
])
def test_window_partitions_hold_few_rows_however_well_they_compress(spark, scratch_dir, monkeypatch, job):
    monkeypatch.setattr(windows, "PARTITION_ROWS", 100)
    spark.range(20_000).selectExpr(
        "id AS reading_id", "'s' AS sensor_id", "1000 * id AS ts_ms", "20D AS temperature", "timestamp_seconds(id) AS ingest_ts"
    ).write.parquet(f"{scratch_dir}/readings.parquet")
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan(job(spark, scratch_dir))) == ["200"]


def test_alarm_partitions_grow_in_number_with_the_input(spark, root, monkeypatch, scratch_dir):
    monkeypatch.setattr(windows, "PARTITION_BYTES", 10_000)
    readings.freezing_alarm(spark, root, f"{scratch_dir}/out")
    parts = [name for name in os.listdir(f"{scratch_dir}/out/output=main") if name.startswith("part-")]
    assert len(parts) == -(-os.path.getsize(f"{root}/readings.parquet") // 10_000)
