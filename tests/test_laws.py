"""Laws the jobs promise, checked on the sf0.01 tables: idempotent reruns and replays,
conservation of rows, and monotone watermarks."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.plans import events, readings
from eventlens.session import remove_scratch, scratch_path
from eventlens.sources.sinks import read_upsert_table, table_exists, upsert


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def rows(df):
    """Sorted rows with NaN replaced by a marker, so equal tables compare equal."""

    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_ingest_twice_gives_the_same_table(spark, root, scratch_dir):
    out = f"{scratch_dir}/ingest"
    first = rows(readings.readings_ingest(spark, root, out))
    second = rows(readings.readings_ingest(spark, root, out))
    assert first == second
    raw = readings.raw_readings(spark, root)
    rejects = spark.read.parquet(f"{out}/output=reject").select("reading_id").distinct().count()
    assert len(first) + rejects == raw.select("reading_id").distinct().count()


def test_merge_redelivery_changes_nothing(spark, root, scratch_dir):
    out = f"{scratch_dir}/merge"
    once = rows(readings.readings_incremental_merge(spark, root, out))
    again = rows(readings.readings_incremental_merge(spark, root, out))
    assert once == again == rows(readings.readings_ingest(spark, root, f"{scratch_dir}/ingest"))


def test_upsert_replay_leaves_table_unchanged(spark, root, scratch_dir):
    out = f"{scratch_dir}/upsert"
    first = rows(events.window_count_upsert(spark, root, out))
    replayed = rows(events.window_count_upsert(spark, root, out))
    assert first == replayed
    assert len(first) == len({(r[0], r[1]) for r in first})


def test_reject_summary_adds_up(spark, root, scratch_dir):
    summary = events.event_lines_reject_summary(spark, root).agg(
        F.sum("n_lines"), F.sum("n_valid"), F.sum("n_bad")
    ).first()
    out = f"{scratch_dir}/parse"
    valid = events.parse_event_lines(spark, root, out).count()
    bad = events.rejected_event_lines(spark, out).count()
    total = events.tagged_lines(spark, root).count()
    assert tuple(summary) == (total, valid, bad)


def test_watermark_never_decreases_along_arrival(spark, root):
    wm = events.ascending_watermark_per_row(spark, root).join(
        events.events(spark, root).select("line_id", "received_ts"), "line_id"
    )
    prev = F.lag("watermark").over(Window.orderBy("received_ts", "line_id"))
    assert wm.withColumn("prev", prev).where(F.col("watermark") < F.col("prev")).count() == 0


def test_longer_delay_counts_at_least_as_much(spark, root):
    short = events.event_time_window_count(spark, root).withColumnRenamed("n", "n_short")
    long = events.custom_watermark_window_count(spark, root).withColumnRenamed("n", "n_long")
    joined = short.join(long, ["key", "window_start"], "left")
    assert joined.where(F.col("n_long").isNull() | (F.col("n_long") < F.col("n_short"))).count() == 0


def test_lateness_report_bounds(spark, root):
    report = events.lateness_report_per_key(spark, root)
    assert report.where((F.col("n_behind") > F.col("n")) | (F.col("n_closed") > F.col("n"))).count() == 0


def test_scratch_tables_can_be_removed(spark, root, scratch_dir):
    out = f"{scratch_dir}/kept"
    events.late_row_split(spark, root, out)
    path = scratch_path(spark, "probe")
    spark.range(3).write.parquet(path)
    remove_scratch(spark)
    assert not table_exists(spark, path)
    assert table_exists(spark, out)


def test_a_merge_rewrites_only_the_buckets_it_reaches(spark, scratch_dir):
    path, schema = f"{scratch_dir}/table", "k long, v long"
    merge = lambda pairs: upsert(spark, spark.createDataFrame(pairs, schema), path, ["k"], ["v"], buckets=16)
    files = lambda: set(read_upsert_table(spark, path).inputFiles())
    assert read_upsert_table(spark, path) is None and merge([]).collect() == []
    merge([(k, 1) for k in range(200)])
    before = files()
    assert len(before) == 16
    table = merge([(7, 3), (7, 2), (8, 0)])
    assert len(files() - before) <= 2
    assert sorted(tuple(r) for r in table.collect()) == [(k, 3 if k == 7 else 1) for k in range(200)]
    after = files()
    assert merge([]).count() == 200 and files() == after
