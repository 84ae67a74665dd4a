"""Operators checked against brute-force Python on small built rows."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators import custom, timers, transforms
from eventlens.sources import sinks


def brute_rising(rows, hold, zero_resets=True):
    """Alerts of one key by literally replaying the rule row by row."""
    out, prev, deadline = [], None, None
    for t, v in rows:
        if deadline is not None and deadline <= t:
            out.append(deadline)
            deadline = None
        if prev is None or (zero_resets and prev == 0.0) or v < prev:
            deadline = None
        elif v > prev and deadline is None:
            deadline = t + hold
        prev = v
    if deadline is not None:
        out.append(deadline)
    return out


def brute_periodic(times, period):
    out, due, n = [], None, 0
    for t in times:
        if due is not None and due <= t:
            out.append((due, n))
            due = None
        if due is None:
            due = t + period
        n += 1
    if due is not None:
        out.append((due, n))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_rising_alerts_match_replay(spark, seed):
    rnd = random.Random(seed)
    data, expected = [], []
    for key in ["hot", "k1", "k2"]:
        t, rows = 0, []
        for _ in range(300 if key == "hot" else 40):
            t += rnd.choice([100, 300, 700, 1000, 1500])
            rows.append((t, rnd.choice([0.0, float(rnd.randint(0, 6))])))
        data += [(key, t_, i, v) for i, (t_, v) in enumerate(rows)]
        expected += [(key, a) for a in brute_rising(rows, 1000)]
    df = spark.createDataFrame(data, "k string, t long, id long, v double").repartition(3)
    got = sorted((r["k"], r["alert_ms"]) for r in timers.rising_alerts(df, "k", "t", "v", "id", 1000).collect())
    assert got == sorted(expected)


def test_periodic_counts_match_replay(spark):
    rnd = random.Random(5)
    times = sorted(rnd.sample(range(0, 200_000), 150))
    df = spark.createDataFrame([("a", t, i) for i, t in enumerate(times)], "k string, t long, id long")
    got = sorted((r["fire_ms"], r["n"]) for r in timers.periodic_counts(df, "k", "t", "id", 10_000).collect())
    assert got == brute_periodic(times, 10_000)


def test_expand_rows_and_union(spark):
    df = spark.createDataFrame([("white",), ("gray",), ("black",), (None,)], "c string")
    got = transforms.expand_rows(df, transforms.copies_by_value(F.col("c"), {"white": 1, "black": 2}))
    assert sorted(r["c"] for r in got.collect()) == ["black", "black", "white"]
    both = transforms.union_all(df, df, df)
    assert both.count() == 12


def test_co_map_never_pairs_rows(spark):
    weights = spark.createDataFrame([("zuoyuan", 130), ("baiyuan", 100)], "name string, value int")
    ages = spark.createDataFrame([("zuoyuan", 35), ("baiyuan", 33)], "name string, value int")
    got = transforms.co_map(
        weights, ages,
        [F.concat("name", F.lit(" weighs "), F.col("value").cast("string")).alias("text")],
        [F.concat("name", F.lit(" is "), F.col("value").cast("string")).alias("text")],
    )
    assert sorted(r["text"] for r in got.collect()) == [
        "baiyuan is 33", "baiyuan weighs 100", "zuoyuan is 35", "zuoyuan weighs 130",
    ]


class Counting:
    """Records its own setup and teardown in the rows it emits."""

    def __init__(self):
        self.opened = 0
        self.name = ""

    def open(self, task_name):
        self.opened += 1
        self.name = task_name

    def map(self, batch, task_name):
        return pd.DataFrame({"id": batch["id"], "task": self.name, "opened": self.opened})

    def close(self):
        pass


def test_map_with_context_opens_once_per_task(spark):
    df = spark.range(0, 1000, numPartitions=4)
    got = custom.map_with_context(df, Counting, "id long, task string, opened int").collect()
    assert len(got) == 1000
    assert {r["opened"] for r in got} == {1}
    assert len({r["task"] for r in got}) == 4


class Mean:
    """Mergeable mean accumulator: (sum, count)."""

    def create(self):
        return (0.0, 0)

    def add(self, acc, values):
        v = values.dropna()
        return (acc[0] + float(v.sum()), acc[1] + int(v.count()))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def test_window_accumulate_matches_builtin_avg(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b"]), rnd.randint(0, 30_000), float(rnd.randint(-5, 5))) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, t long, v double").repartition(4)
    got = {
        (r["k"], r["window_start_ms"]): r["result"]
        for r in custom.window_accumulate(df, ["k"], "t", "v", 5000, Mean(), "double").collect()
    }
    want = {
        (r["k"], r["ws"]): r["m"]
        for r in df.groupBy("k", (F.col("t") - F.col("t") % 5000).alias("ws")).agg(F.avg("v").alias("m")).collect()
    }
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_window_apply_sees_whole_window(spark):
    df = spark.createDataFrame([("a", 1000, 1.0), ("a", 2000, 2.0), ("a", 6000, 3.0)], "k string, t long, v double")

    def describe(key, start, end, rows):
        return pd.DataFrame({"k": [key[0]], "start": [start], "end": [end], "size": [len(rows)]})

    got = sorted(tuple(r) for r in custom.window_apply(
        df, ["k"], "t", 5000, describe, "k string, start long, end long, size long"
    ).collect())
    assert got == [("a", 0, 5000, 2), ("a", 5000, 10000, 1)]


def test_window_apply_joins_windows_over_batches(spark):
    """Windows that span Arrow batches, and null keys, come whole."""
    rows = [(k, t, float(t)) for k in ("a", "b", None) for t in range(0, 20_000, 500)]
    df = spark.createDataFrame(rows, "k string, t long, v double").repartition(5)
    count = lambda key, start, end, rows: pd.DataFrame({"k": [key[0]], "start": [start], "n": [len(rows)], "total": [rows["v"].sum()]})
    for size in ("3", "10", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            got = custom.window_apply(df, ["k"], "t", 5000, count, "k string, start long, n long, total double").collect()
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        want = [(k, s, 10, sum(range(s, s + 5000, 500))) for k in ("a", "b", None) for s in range(0, 20_000, 5000)]
        assert sorted(map(str, ((r.k, r.start, r.n, int(r.total)) for r in got))) == sorted(map(str, want))


def test_upsert_keeps_latest_and_replays_idempotently(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long")
    sinks.upsert(spark, first, path, ["k"], ["n"])
    update = spark.createDataFrame([("a", 3), ("c", 1)], "k string, n long")
    sinks.upsert(spark, update, path, ["k"], ["n"])
    again = sinks.upsert(spark, update, path, ["k"], ["n"])
    assert sorted(tuple(r) for r in again.collect()) == [("a", 3), ("b", 1), ("c", 1)]


def test_append_unseen_is_idempotent_and_order_free(spark, scratch_dir):
    schema = "id long, v string, hour long, output string"
    rows_a = spark.createDataFrame([(1, "x", 0, "clean"), (2, "y", 1, "reject")], schema)
    rows_b = spark.createDataFrame([(2, "y", 1, "reject"), (3, "z", 1, "clean")], schema)
    p1, p2 = f"{scratch_dir}/one", f"{scratch_dir}/two"
    for rows in (rows_a, rows_b, rows_a):
        sinks.append_unseen(spark, rows, p1, "id", "hour")
    for rows in (rows_b, rows_a):
        sinks.append_unseen(spark, rows, p2, "id", "hour")
    def read(p):
        return sorted((r["id"], r["v"], r["output"]) for r in spark.read.parquet(p).collect())

    assert read(p1) == read(p2) == [(1, "x", "clean"), (2, "y", "reject"), (3, "z", "clean")]


@pytest.mark.parametrize("num_ranges", [1, 5, 23])
def test_rising_alerts_split_across_ranges(spark, num_ranges):
    """Long rising stretches span whole ranges, so heads resolve over several rounds."""
    rnd = random.Random(num_ranges)
    data, expected = [], []
    for key in ["hot", "cold"]:
        t, v, rows = 0, 0.0, []
        for step in range(400 if key == "hot" else 30):
            t += rnd.choice([200, 400, 900, 1200])
            v = v + 1.0 if (step // 60) % 2 == 0 else rnd.choice([v - 1.0, v, v + 1.0, 0.0])
            rows.append((t, v))
        data += [(key, t_, i, v_) for i, (t_, v_) in enumerate(rows)]
        expected += [(key, a) for a in brute_rising(rows, 1000)]
    df = spark.createDataFrame(data, "k string, t long, id long, v double")
    got = sorted(
        (r["k"], r["alert_ms"])
        for r in timers.rising_alerts(df, "k", "t", "v", "id", 1000, num_ranges=num_ranges).collect()
    )
    assert got == sorted(expected)


def test_running_fold_keeps_minimum_with_placeholder_time(spark):
    from eventlens.operators.running import running_fold

    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 7.0), ("a", 3, 3.0), ("b", 1, 1.0)], "k string, t long, v double")

    def keep_min(acc, row):
        return {"k": row["k"], "t": 0, "v": min(acc["v"], row["v"])}

    got = sorted(tuple(r) for r in running_fold(df, "k", ["t"], keep_min, "k string, t long, v double").collect())
    assert got == [("a", 0, 3.0), ("a", 0, 5.0), ("a", 1, 5.0), ("b", 1, 1.0)]


def test_running_aggregate_sum_per_key(spark):
    from eventlens.operators.running import running_aggregate

    df = spark.createDataFrame([("a", i, float(i)) for i in range(1, 6)] + [("b", 1, 10.0)], "k string, t long, v double")
    got = sorted(
        (r["k"], r["t"], r["total"])
        for r in running_aggregate(df, ["k"], ["t"], {"total": ("sum", "v")}).collect()
    )
    assert got == [("a", 1, 1.0), ("a", 2, 3.0), ("a", 3, 6.0), ("a", 4, 10.0), ("a", 5, 15.0), ("b", 1, 10.0)]


def test_read_lines(spark, scratch_dir):
    from eventlens.sources.tables import read_lines

    with open(f"{scratch_dir}/feed.txt", "w") as fh:
        fh.write("hello world\n\nhello\n")
    assert [r["value"] for r in read_lines(spark, f"{scratch_dir}/feed.txt").collect()] == ["hello world", "", "hello"]


class Marking:
    """Writes one marker file per setup and per teardown into a folder."""

    folder = ""

    def open(self, task_name):
        self.task = task_name.replace("/", "_")
        open(os.path.join(self.folder, f"open__{self.task}__{uuid.uuid4().hex}"), "w").close()

    def map(self, batch, task_name):
        return pd.DataFrame({"id": batch["id"]})

    def close(self):
        open(os.path.join(self.folder, f"close__{self.task}__{uuid.uuid4().hex}"), "w").close()


def test_map_with_context_tears_down_once_per_task(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "marks")
    os.makedirs(folder)

    def factory():
        fn = Marking()
        fn.folder = folder
        return fn

    df = spark.range(0, 600, numPartitions=3)
    assert custom.map_with_context(df, factory, "id long").count() == 600
    opened = Counter(name.split("__")[1] for name in os.listdir(folder) if name.startswith("open__"))
    closed = Counter(name.split("__")[1] for name in os.listdir(folder) if name.startswith("close__"))
    assert len(opened) == 3 and set(opened.values()) == {1} and opened == closed


@pytest.mark.parametrize("num_ranges", [1, 4, 13, 40])
def test_periodic_counts_split_across_ranges(spark, num_ranges):
    """Dense and sparse stretches, ties in time and several keys, across many ranges."""
    rnd = random.Random(num_ranges)
    data, expected = [], []
    for key, count in [("hot", 500), ("k1", 30), ("k2", 3)]:
        t, times = 0, []
        for _ in range(count):
            t += rnd.choice([0, 250, 400, 900, 3000, 9000, 10_000, 25_000])
            times.append(t)
        data += [(key, t_, i) for i, t_ in enumerate(times)]
        expected += [(key, due, n) for due, n in brute_periodic(times, 10_000)]
    df = spark.createDataFrame(data, "k string, t long, id long")
    got = sorted(
        (r["k"], r["fire_ms"], r["n"])
        for r in timers.periodic_counts(df, "k", "t", "id", 10_000, num_ranges=num_ranges).collect()
    )
    assert got == sorted(expected)


def test_periodic_counts_fallback_is_exact(spark):
    rnd = random.Random(9)
    times = sorted(rnd.sample(range(0, 100_000), 80))
    df = spark.createDataFrame([("a", t, i) for i, t in enumerate(times)], "k string, t long, id long")
    got = sorted(
        (r["fire_ms"], r["n"])
        for r in timers.periodic_counts(df, "k", "t", "id", 10_000, num_ranges=6, max_summary_rows=0).collect()
    )
    assert got == brute_periodic(times, 10_000)


@pytest.mark.parametrize("num_ranges", [3, 17])
def test_timer_scans_apply_repeated_deliveries_once(spark, num_ranges):
    rnd = random.Random(40 + num_ranges)
    t, rows = 0, []
    for i in range(300):
        t += rnd.choice([0, 300, 800, 1500, 12_000])
        rows.append(("a", t, i, float(rnd.randint(0, 5))))
    with_copies = rows + [r for r in rows if rnd.random() < 0.2] * 2
    rnd.shuffle(with_copies)
    df = spark.createDataFrame(with_copies, "k string, t long, id long, v double")
    alerts = sorted(r["alert_ms"] for r in timers.rising_alerts(df, "k", "t", "v", "id", 1000, num_ranges=num_ranges).collect())
    assert alerts == brute_rising([(r[1], r[3]) for r in rows], 1000)
    fired = sorted((r["fire_ms"], r["n"]) for r in timers.periodic_counts(df, "k", "t", "id", 10_000, num_ranges=num_ranges).collect())
    assert fired == brute_periodic([r[1] for r in rows], 10_000)
