"""Timer-driven per-key operators on tables: follow-ups, rising alerts, periodic counts.

Follow-ups are a projection and a distinct. Rising alerts and periodic counts chain
deadlines: each deadline depends on when the previous one fired, which no fixed window
frame expresses. Both are still split within a key: rows are cut into balanced ranges of
(key, time) and checkpointed. Every range is scanned in parallel; only the part of a key
that continues from the previous range depends on the state it enters with. That part is
resolved from small per-range summaries and re-run. The rising alert's state resets at
every fall. For the periodic count, one heap sweep follows all possible entry points at
once. No task ever holds a key's whole history. The transition classes are shared with
the streaming forms.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import materialize
from eventlens.session import checkpoint_root


def followups(df: DataFrame, keys: Sequence[str], time_ms: str, delay_ms: int) -> DataFrame:
    """One follow-up per key and instant ``time + delay_ms`` (timers of one key and
    instant coincide, so duplicates give one). Column ``fire_ms``."""
    return df.select(*keys, (F.col(time_ms) + F.lit(delay_ms)).alias("fire_ms")).distinct()


class RisingAlert:
    """State machine of the rising-temperature alert for one key.

    State: the previous value and an optional deadline. Before each row a deadline at or
    before the row's time fires (an alert) and clears. Then: no previous value, a
    previous value of 0.0 (when ``zero_resets``) or a fall clears the deadline; a rise
    with no deadline sets one ``hold_ms`` later; anything else (equal values, NaN) keeps it.
    """

    def __init__(self, hold_ms: int, zero_resets: bool = True) -> None:
        self.hold_ms = hold_ms
        self.zero_resets = zero_resets
        self.prev: float | None = None
        self.deadline: int | None = None

    def step(self, t: int, value: float) -> int | None:
        fired = None
        if self.deadline is not None and self.deadline <= t:
            fired, self.deadline = self.deadline, None
        prev = self.prev
        if prev is None or (self.zero_resets and prev == 0.0) or value < prev:
            self.deadline = None
        elif value > prev and self.deadline is None:
            self.deadline = t + self.hold_ms
        self.prev = value
        return fired

    def flush(self) -> int | None:
        fired, self.deadline = self.deadline, None
        return fired


class PeriodicCount:
    """Timer that reports how many rows a key retained, ``period_ms`` after an arming row.

    A row arms the timer when none is set. A timer due at ``t`` fires before any row at
    ``t``, reports all rows so far (never cleared) and unsets itself.
    """

    def __init__(self, period_ms: int) -> None:
        self.period_ms = period_ms
        self.count = 0
        self.due: int | None = None

    def step(self, t: int) -> tuple[int, int] | None:
        fired = None
        if self.due is not None and self.due <= t:
            fired, self.due = (self.due, self.count), None
        if self.due is None:
            self.due = t + self.period_ms
        self.count += 1
        return fired

    def flush(self) -> tuple[int, int] | None:
        if self.due is None:
            return None
        fired, self.due = (self.due, self.count), None
        return fired


def _ordered_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *order)


def rising_alerts(
    df: DataFrame,
    key: str,
    time_ms: str,
    value: str,
    tiebreak: str,
    hold_ms: int = 1000,
    zero_resets: bool = True,
    num_ranges: int | None = None,
) -> DataFrame:
    """Alerts (``key``, ``alert_ms``) of ``RisingAlert`` per key in (time, tiebreak) order.

    Rows with a null value are ignored; deadlines pending after a key's last row fire.
    Repeated deliveries (equal key, time and tiebreak) are applied once.

    The alert state resets at every fall (and at a 0.0 or first value): after such a row
    the deadline is cleared, whatever happened before. That makes the scan splittable
    even inside one key:

    1. Rows are cut into ``num_ranges`` balanced ranges of (key, time, tiebreak) and
       checkpointed, so a busy key spans many ranges and range numbers are stable.
    2. Every range is scanned in parallel. Its rows are exact except the *head*: the rows
       of a key continuing from the previous range up to its first reset, whose entry
       deadline is still unknown. The previous value is known from a per-range summary.
    3. Heads are re-run once the pending deadline at the end of the previous range is
       known: in one round, unless a whole range is one rising stretch, which adds a round.

    Work per task is bounded by the range size, never by a key's history.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = df.schema[key].dataType.simpleString()
    rows = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("k"),
        F.col(time_ms).cast("long").alias("t"),
        F.col(tiebreak).cast("long").alias("tb"),
        F.col(value).cast("double").alias("v"),
    )
    checkpoint_root(spark)
    ranged = (
        rows.repartitionByRange(n, F.col("k").asc_nulls_first(), "t", "tb")
        .sortWithinPartitions(F.col("k").asc_nulls_first(), "t", "tb")
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    order = F.struct("k", "t", "tb")
    summary = {
        r["p"]: (r["first_k"], r["last_k"], r["last_v"])
        for r in ranged.groupBy(F.col("part").alias("p"))
        .agg(
            F.min_by("k", order).alias("first_k"),
            F.max_by("k", order).alias("last_k"),
            F.max_by("v", order).alias("last_v"),
        )
        .collect()
    }
    parts = sorted(summary)
    prev_of = dict(zip(parts[1:], parts[:-1]))
    next_of = dict(zip(parts[:-1], parts[1:]))
    carry = {p: (summary[prev_of[p]][1], summary[prev_of[p]][2]) for p in prev_of}

    out_schema = (
        f"kind string, part int, k {key_type}, t long, tb long, v double, alert_ms long, "
        f"status string, last_k {key_type}, deadline long"
    )
    scanned = materialize(
        ranged.mapInPandas(_range_scan(carry, hold_ms, zero_resets), schema=out_schema), "rising-scan"
    )
    meta = {r["part"]: r for r in scanned.where("kind = 'meta'").collect()}

    # Resolve entry deadlines range by range; each round re-runs the heads whose entry is known.
    exit_deadline = {p: m["deadline"] for p, m in meta.items() if m["status"] != "range_end"}
    pending = [p for p, m in meta.items() if m["status"] != "none"]
    head_alerts = []
    while pending:
        ready = {p: exit_deadline.get(prev_of[p]) for p in pending if prev_of[p] in exit_deadline}
        if not ready:
            raise RuntimeError("rising alert head resolution made no progress")
        results = _run_heads(scanned, ready, carry, meta, hold_ms, zero_resets, key_type)
        head_alerts.append(results.where("kind = 'alert'").select("k", "alert_ms"))
        for r in results.where("kind = 'exit'").collect():
            exit_deadline[r["part"]] = r["alert_ms"]
        pending = [p for p in pending if p not in ready]

    final = [
        (meta[p]["last_k"], exit_deadline[p])
        for p in parts
        if exit_deadline.get(p) is not None
        and (p not in next_of or summary[next_of[p]][0] != meta[p]["last_k"])
    ]
    alerts = scanned.where("kind = 'alert'").select("k", "alert_ms")
    for extra in head_alerts:
        alerts = alerts.unionByName(extra)
    if final:
        alerts = alerts.unionByName(spark.createDataFrame(final, f"k {key_type}, alert_ms long"))
    return alerts.select(F.col("k").alias(key), "alert_ms")


def _range_scan(carry: dict, hold_ms: int, zero_resets: bool):
    """Scan one range; returns alert rows, head rows and one meta row (see ``rising_alerts``)."""

    def is_reset(prev, v) -> bool:
        return prev is None or (zero_resets and prev == 0.0) or v < prev

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, carry_k, carry_v = None, None, None
        rows_out: list[tuple] = []
        current, machine, first, head, status = None, None, True, False, "none"
        last_row = None
        for pdf in batches:
            if pdf.empty:
                continue
            if part is None:
                part = int(pdf["part"].iloc[0])
                carry_k, carry_v = carry.get(part, (None, None))
            for k, t, tb, v in zip(pdf["k"].tolist(), pdf["t"].tolist(), pdf["tb"].tolist(), pdf["v"].tolist()):
                if (k, t, tb) == last_row:
                    continue
                last_row = (k, t, tb)
                if machine is None or k != current:
                    if machine is not None and not head:
                        f = machine.flush()
                        if f is not None:
                            rows_out.append(("alert", part, current, None, None, None, f))
                    if head:
                        status = "key_end"
                        head = False
                    current, machine = k, RisingAlert(hold_ms, zero_resets)
                    if first and part in carry and k == carry_k:
                        machine.prev, head, status = carry_v, True, "range_end"
                    first = False
                if head:
                    rows_out.append(("head", part, k, int(t), int(tb), float(v), None))
                    reset = is_reset(machine.prev, v)
                    machine.prev = v
                    if reset:
                        head, status, machine.deadline = False, "reset", None
                    continue
                f = machine.step(int(t), float(v))
                if f is not None:
                    rows_out.append(("alert", part, k, None, None, None, f))
            if len(rows_out) >= 10_000:
                yield _scan_frame(rows_out)
                rows_out = []
        if machine is not None:
            deadline = None if head else machine.deadline
            rows_out.append(("meta", part, None, None, None, None, None, status, current, deadline))
        if rows_out:
            yield _scan_frame(rows_out)

    return scan


def _scan_frame(rows: list[tuple]) -> pd.DataFrame:
    cols = ["kind", "part", "k", "t", "tb", "v", "alert_ms", "status", "last_k", "deadline"]
    full = [r + (None,) * (len(cols) - len(r)) for r in rows]
    frame = pd.DataFrame(full, columns=cols)
    for c in ("part", "t", "tb", "alert_ms", "deadline"):
        frame[c] = frame[c].astype("Int64")
    return frame


def _run_heads(scanned, ready: dict, carry: dict, meta: dict, hold_ms: int, zero_resets: bool, key_type: str):
    """Re-run the head rows of the ``ready`` ranges with their now known entry deadlines."""
    statuses = {p: meta[p]["status"] for p in ready}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        part = int(pdf["part"].iloc[0])
        pdf = pdf.sort_values(["t", "tb"]).drop_duplicates(["t", "tb"])
        machine = RisingAlert(hold_ms, zero_resets)
        machine.prev = carry[part][1]
        machine.deadline = ready[part]
        out = []
        k = pdf["k"].iloc[0]
        for t, v in zip(pdf["t"].tolist(), pdf["v"].tolist()):
            f = machine.step(int(t), float(v))
            if f is not None:
                out.append(("alert", part, k, f))
        if statuses[part] == "key_end":
            f = machine.flush()
            if f is not None:
                out.append(("alert", part, k, f))
        elif statuses[part] == "range_end":
            out.append(("exit", part, k, machine.deadline))
        return pd.DataFrame(out, columns=["kind", "part", "k", "alert_ms"]).astype({"alert_ms": "Int64"})

    heads = scanned.where((F.col("kind") == "head") & F.col("part").isin(list(ready))).select("part", "k", "t", "tb", "v")
    return materialize(
        heads.groupBy("part").applyInPandas(run, schema=f"kind string, part int, k {key_type}, alert_ms long"),
        "rising-heads",
    )


def periodic_counts(
    df: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: str,
    period_ms: int,
    num_ranges: int | None = None,
    max_summary_rows: int = 1_000_000,
) -> DataFrame:
    """Firings (``key``, ``fire_ms``, ``n``) of ``PeriodicCount`` per key in time order.

    Repeated deliveries (equal key, time and tiebreak) count once. A key's timer chain depends only on where it stands at a range boundary, so a busy key
    is split over ranges of (key, time, tiebreak), checkpointed, and scanned in parallel:

    1. Keys that start inside a range are exact there. For a key that continues from the
       previous range, the entry point (which of the range's rows within one period of its
       start is the first to arm) is unknown, so one heap sweep follows all candidate entry
       points at once and records the pending timer each would leave at the range end.
       Chains that fire at the same row merge from then on.
    2. On the driver, ranges are chained in order through these small summaries.
    3. Continuing keys are re-run from their resolved entry.

    The summary has at most one row per candidate entry point (rows in the first period
    of a range). If it would exceed ``max_summary_rows``, the exact sequential scan per
    key is used instead.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = df.schema[key].dataType.simpleString()
    rows = df.select(
        F.col(key).alias("k"), F.col(time_ms).cast("long").alias("t"), F.col(tiebreak).cast("long").alias("tb")
    )
    checkpoint_root(spark)
    ranged = (
        rows.repartitionByRange(n, F.col("k").asc_nulls_first(), "t", "tb")
        .sortWithinPartitions(F.col("k").asc_nulls_first(), "t", "tb")
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    order = F.struct("k", "t", "tb")
    bounds = {
        r["p"]: r
        for r in ranged.groupBy(F.col("part").alias("p"))
        .agg(
            F.min_by("k", order).alias("first_k"),
            F.max_by("k", order).alias("last_k"),
            F.count_distinct("t", "tb").alias("rows"),
        )
        .collect()
    }
    parts = sorted(bounds)
    prev_of = dict(zip(parts[1:], parts[:-1]))
    continuing = {p for p in prev_of if bounds[prev_of[p]]["last_k"] == bounds[p]["first_k"]}
    out_schema = (
        f"kind string, part int, k {key_type}, fire_ms long, n long, cand long, cand_t long, exit_due long, "
        f"exit_count long"
    )
    scanned = materialize(
        ranged.mapInPandas(_periodic_range_scan(continuing, period_ms), schema=out_schema), "periodic-scan"
    )
    summary = scanned.where(F.col("kind").isin("cand", "exit"))
    if summary.count() > max_summary_rows:
        return _periodic_sequential(df, key, time_ms, tiebreak, period_ms)

    cands: dict[int, list] = {}
    exits: dict[int, tuple] = {}
    for r in summary.collect():
        if r["kind"] == "cand":
            cands.setdefault(r["part"], []).append((r["cand"], r["cand_t"], r["exit_due"], r["exit_count"]))
        else:
            exits[r["part"]] = (r["exit_due"], r["exit_count"])
    # Chain the ranges: entry of a continuing range = pending timer and count at the end of
    # the previous range for the same key.
    entries: dict[int, tuple] = {}
    state_at_end: dict[int, tuple] = {}
    for p in parts:
        if p in continuing:
            due_in, count_in = state_at_end[prev_of[p]]
            entries[p] = (due_in, count_in)
            table = sorted(cands.get(p, []))
            j = next((cid for cid, ct, _, _ in table if ct is not None and (due_in is None or ct >= due_in)), None)
            single_key = bounds[p]["first_k"] == bounds[p]["last_k"]
            if single_key:
                if j is None:
                    state_at_end[p] = (due_in, count_in + bounds[p]["rows"])
                else:
                    exit_due, local = next((due, cnt) for cid, _, due, cnt in table if cid == j)
                    state_at_end[p] = (exit_due, count_in + local)
                continue
        if p in exits:
            state_at_end[p] = exits[p]
    heads = ranged.mapInPandas(_periodic_heads(entries, period_ms), schema=out_schema)
    fired = scanned.where("kind = 'fire'").unionByName(heads.where("kind = 'fire'"))
    tails = [
        (bounds[p]["last_k"], state_at_end[p][0], state_at_end[p][1])
        for p in parts
        if p in state_at_end and state_at_end[p][0] is not None
        and (p == parts[-1] or bounds[parts[parts.index(p) + 1]]["first_k"] != bounds[p]["last_k"])
    ]
    result = fired.select(F.col("k").alias(key), "fire_ms", "n")
    if tails:
        result = result.unionByName(spark.createDataFrame(tails, f"{key} {key_type}, fire_ms long, n long"))
    return result


def _periodic_range_scan(continuing: set, period_ms: int):
    """Pass 1: exact firings of keys starting in the range; candidate sweep for a key that
    continues from the previous range; pending state of the range's last key."""

    def emit_rows(rows: list[tuple]) -> pd.DataFrame:
        cols = ["kind", "part", "k", "fire_ms", "n", "cand", "cand_t", "exit_due", "exit_count"]
        frame = pd.DataFrame([r + (None,) * (len(cols) - len(r)) for r in rows], columns=cols)
        for c in cols[3:]:
            frame[c] = frame[c].astype("Int64")
        return frame

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = None
        out: list[tuple] = []
        current, machine, first = None, None, True
        sweep, last_row = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            if part is None:
                part = int(pdf["part"].iloc[0])
            for k, t, tb in zip(pdf["k"].tolist(), pdf["t"].tolist(), pdf["tb"].tolist()):
                if (k, t, tb) == last_row:
                    continue
                last_row = (k, t, tb)
                t = int(t)
                if (machine is None and sweep is None) or k != current:
                    if sweep is not None:
                        out += sweep.summary(part)
                        sweep = None
                    elif machine is not None:
                        f = machine.flush()
                        if f is not None:
                            out.append(("fire", part, current, f[0], f[1]))
                    current, machine = k, None
                    if first and part in continuing:
                        sweep = _CandidateSweep(period_ms)
                    else:
                        machine = PeriodicCount(period_ms)
                    first = False
                if sweep is not None:
                    sweep.step(t)
                    continue
                f = machine.step(t)
                if f is not None:
                    out.append(("fire", part, k, f[0], f[1]))
            if len(out) >= 10_000:
                yield emit_rows(out)
                out = []
        if sweep is not None:
            out += sweep.summary(part)
        elif machine is not None:
            out.append(("exit", part, current, None, None, None, None, machine.due, machine.count))
        if out:
            yield emit_rows(out)

    return scan


class _CandidateSweep:
    """Follows every possible entry point of a continuing key through one range at once.

    Candidate ``j`` means the first row to arm the timer in this range is row ``j`` (the
    entry timer fired just before it, or there was none). Only rows within one period of
    the key's first row in the range can be candidates. Candidates whose timers fire at the
    same row re-arm identically, so they are merged; a heap holds one entry per distinct
    pending timer.
    """

    def __init__(self, period_ms: int) -> None:
        self.period = period_ms
        self.times: list[int] = []
        self.parent: list[int] = []
        self.heap: list[tuple[int, int]] = []
        self.first_t: int | None = None
        self.open = True

    def _find(self, c: int) -> int:
        while self.parent[c] != c:
            self.parent[c] = self.parent[self.parent[c]]
            c = self.parent[c]
        return c

    def step(self, t: int) -> None:
        i = len(self.times)
        self.times.append(t)
        if self.first_t is None:
            self.first_t = t
        fired = []
        while self.heap and self.heap[0][0] <= t:
            fired.append(heapq.heappop(self.heap)[1])
        if self.open:
            # Row i can be the first to arm only if the entry timer (due at most one
            # period after the range's first row) is still pending at every earlier row.
            self.parent.append(i)
            fired.append(i)
            self.open = t < self.first_t + self.period
        if fired:
            root = self._find(fired[0])
            for c in fired[1:]:
                self.parent[self._find(c)] = root
            heapq.heappush(self.heap, (t + self.period, root))

    def summary(self, part: int) -> list[tuple]:
        """Per candidate: its time, and the pending timer and rows counted at the end."""
        pending = {root: due for due, root in self.heap}
        total = len(self.times)
        rows = []
        for c in range(len(self.parent)):
            rows.append(("cand", part, None, None, None, c, self.times[c], pending.get(self._find(c)), total))
        if len(self.parent) == total:
            rows.append(("cand", part, None, None, None, total, None, None, total))
        return rows


def _periodic_heads(entries: dict, period_ms: int):
    """Pass 3: re-run each continuing key of a range from its resolved entry state."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, machine, last_row = None, None, None
        out, head_key, done = [], None, False
        for pdf in batches:
            if done:
                break
            if pdf.empty:
                continue
            if part is None:
                part = int(pdf["part"].iloc[0])
                if part not in entries:
                    return
                machine = PeriodicCount(period_ms)
                machine.due, machine.count = entries[part]
            for k, t, tb in zip(pdf["k"].tolist(), pdf["t"].tolist(), pdf["tb"].tolist()):
                if (k, t, tb) == last_row:
                    continue
                last_row = (k, t, tb)
                if head_key is None:
                    head_key = k
                if k != head_key:
                    f = machine.flush()
                    if f is not None:
                        out.append(("fire", part, head_key, f[0], f[1]))
                    done = True
                    break
                f = machine.step(int(t))
                if f is not None:
                    out.append(("fire", part, head_key, f[0], f[1]))
        if out:
            cols = ["kind", "part", "k", "fire_ms", "n", "cand", "cand_t", "exit_due", "exit_count"]
            frame = pd.DataFrame([r + (None,) * 4 for r in out], columns=cols)
            for c in cols[3:]:
                frame[c] = frame[c].astype("Int64")
            yield frame

    return scan


def _periodic_sequential(df: DataFrame, key: str, time_ms: str, tiebreak: str, period_ms: int) -> DataFrame:
    """Exact per-key sequential scan (used when candidate summaries would be too large)."""
    rows = _ordered_by_key(df.select(key, time_ms, tiebreak), key, [time_ms, tiebreak])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, machine, last_row = None, None, None
        for pdf in batches:
            out = []
            for k, t, tb in zip(pdf[key].tolist(), pdf[time_ms].tolist(), pdf[tiebreak].tolist()):
                if (k, t, tb) == last_row:
                    continue
                last_row = (k, t, tb)
                if machine is None or k != current:
                    if machine is not None:
                        f = machine.flush()
                        if f is not None:
                            out.append((current, *f))
                    current, machine = k, PeriodicCount(period_ms)
                f = machine.step(int(t))
                if f is not None:
                    out.append((k, *f))
            if out:
                yield pd.DataFrame(out, columns=[key, "fire_ms", "n"])
        if machine is not None:
            f = machine.flush()
            if f is not None:
                yield pd.DataFrame([(current, *f)], columns=[key, "fire_ms", "n"])

    key_type = df.schema[key].dataType.simpleString()
    return rows.mapInPandas(scan, schema=f"{key} {key_type}, fire_ms bigint, n bigint")
