"""Temporal joins: interval join, tumbling-window join and the command-controlled gate.

The interval join adds a time bucket to the equality keys, so a busy key is compared only
against rows in neighbouring buckets instead of against its whole history. The gate is
expressed as a keyed prefix scan over a union of readings and gate edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Scan, prefix_scan
from eventlens.operators.windows import with_tumbling_window


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ms: str,
    right_ms: str,
    lower_ms: int,
    upper_ms: int,
    bucket_ms: int | None = None,
    left_id: str | None = None,
    right_id: str | None = None,
) -> DataFrame:
    """Inner join of rows with equal ``keys`` and ``left + lower <= right <= left + upper``.

    Both ends are inclusive. Right rows fall into ``bucket_ms`` buckets of their time; each
    left row is sent to the few buckets its interval overlaps, and the join runs on
    ``keys + bucket`` with the exact interval as a residual condition. Each right row is in
    one bucket, so every pair is produced exactly once. Column names of the two sides must
    not clash apart from ``keys``.

    With ``left_id`` / ``right_id``, repeated deliveries of a row (same id, same key and
    time) are joined once. They are removed by id before the join, whose own exchanges Spark
    can then split where one key's bucket holds very many rows.
    """
    if lower_ms > upper_ms:
        raise ValueError("lower_ms must not exceed upper_ms")
    b = bucket_ms or max(upper_ms - lower_ms, 1)
    lo = F.floor((F.col(left_ms) + F.lit(lower_ms)) / F.lit(b))
    hi = F.floor((F.col(left_ms) + F.lit(upper_ms)) / F.lit(b))
    l_b = _once(left, left_id).withColumn("__bucket", F.explode(F.sequence(lo, hi)))
    r_b = _once(right, right_id).withColumn("__bucket", F.floor(F.col(right_ms) / F.lit(b)))
    cond = [l_b[k] == r_b[k] for k in keys] + [
        l_b["__bucket"] == r_b["__bucket"],
        r_b[right_ms] >= l_b[left_ms] + F.lit(lower_ms),
        r_b[right_ms] <= l_b[left_ms] + F.lit(upper_ms),
    ]
    others = [c for c in right.columns if c not in keys]
    return l_b.join(r_b, cond, "inner").select(
        *[l_b[c] for c in left.columns], *[r_b[c] for c in others]
    )


def _once(df: DataFrame, id_col: str | None) -> DataFrame:
    return df if id_col is None else df.dropDuplicates([id_col])


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ms: str,
    right_ms: str,
    size_ms: int,
    left_id: str | None = None,
    right_id: str | None = None,
) -> DataFrame:
    """Every pair with equal ``keys`` in the same tumbling window; adds ``window_start_ms``.

    Rows in neighbouring windows never match, however close in time. With ``left_id`` /
    ``right_id`` repeated deliveries are joined once, as in ``interval_join``.
    """
    lw = with_tumbling_window(_once(left, left_id), left_ms, size_ms).drop("window_end_ms")
    rw = with_tumbling_window(_once(right, right_id), right_ms, size_ms).drop("window_end_ms")
    return lw.join(rw, [*keys, "window_start_ms"], "inner")


def timed_gate(
    readings: DataFrame,
    commands: DataFrame,
    key: str,
    time_ms: str,
    reading_id: str,
    command_time_ms: str,
    duration_ms: str,
    command_id: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Readings that pass a per-key gate opened by commands and closed by any expiry.

    A command at ``t`` with a positive duration ``d`` opens the key's gate at ``t`` and
    closes it at ``t + d``, even if a later command reopened it. The gate starts closed;
    at one instant closes come first, then opens, then readings. A reading passes when the
    latest edge before it is an open. Commands with null or non-positive durations are
    ignored. Readings and edges are unioned and the latest edge per key comes from a keyed
    prefix scan, so a busy key is spread over many tasks.
    """
    valid = commands.where(F.col(duration_ms) > 0)

    def edge_cols(t, rank: int, flag: int) -> list:
        return [
            F.col(key).alias("__key"),
            t.alias("__t"),
            F.lit(rank).alias("__rank"),
            F.col(command_id).alias("__id"),
            F.lit(flag).alias("__flag"),
        ]

    edges = valid.select(*edge_cols(F.col(command_time_ms), 1, 1)).unionByName(
        valid.select(*edge_cols(F.col(command_time_ms) + F.col(duration_ms), 0, 0))
    )
    reading_cols = list(readings.columns)
    staged_readings = readings.select(
        F.col(key).alias("__key"),
        F.col(time_ms).alias("__t"),
        F.lit(2).alias("__rank"),
        F.col(reading_id).alias("__id"),
        F.lit(None).cast("int").alias("__flag"),
        F.struct(*reading_cols).alias("__reading"),
    )
    # Edges of keys without readings pass through the scan and never open a reading's gate;
    # keeping them is cheaper than a second pass over the readings to filter them out.
    staged_edges = edges.withColumn(
        "__reading", F.lit(None).cast(staged_readings.schema["__reading"].dataType)
    )
    combined = staged_readings.unionByName(staged_edges)
    latest = F.when(
        F.col("__flag").isNotNull(), F.struct("__t", "__rank", "__id", "__flag")
    )
    scanned = prefix_scan(
        combined,
        order=["__t", "__rank", "__id"],
        scans=[Scan("__gate", "max", latest)],
        keys=["__key"],
        num_ranges=num_ranges,
    )
    return scanned.where(
        (F.col("__rank") == 2) & (F.col("__gate.__flag") == 1)
    ).select("__reading.*")
