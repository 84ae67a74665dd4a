"""Late-data policies on an arrival log with a per-row watermark.

Three meanings of late are used by the jobs, with ``last = window_end - 1 ms``:

* behind the watermark: ``time < watermark`` (the row itself is out of order);
* in a closed window: ``last <= watermark`` (its window has already fired);
* beyond allowed lateness: ``last + lateness <= watermark`` (its window's state is gone).

Every function takes rows that already carry a watermark column (see
``operators.watermark``) and is a plain projection, filter or hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import with_tumbling_window


def behind_watermark(time_ms: str, wm: str) -> Column:
    """True when the row's time is strictly behind its watermark (null watermark: false)."""
    return F.coalesce(F.col(time_ms) < F.col(wm), F.lit(False))


def window_closed(window_end_ms: str, wm: str) -> Column:
    """True when the row's window had already fired: ``window_end - 1 <= watermark``."""
    return F.coalesce(F.col(window_end_ms) - F.lit(1) <= F.col(wm), F.lit(False))


def watermarked_window_count(
    df: DataFrame, keys: Sequence[str], time_ms: str, wm: str, size_ms: int
) -> DataFrame:
    """Count rows per key and tumbling window, dropping rows whose window had closed.

    A row behind the watermark still counts while its window is open. The end of the
    table closes every window, so every window with a counted row appears once.
    """
    w = with_tumbling_window(df, time_ms, size_ms)
    return (
        w.where(~window_closed("window_end_ms", wm))
        .groupBy(*keys, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def allowed_lateness_results(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    wm: str,
    arrival_order: Sequence[str],
    size_ms: int,
    lateness_ms: int,
) -> DataFrame:
    """Window counts with corrections for late rows within ``lateness_ms``.

    Per key and window: one first result counting the on-time rows (watermark null or
    below ``last``), then one update per tolerated row (``last <= wm < last + lateness``)
    in arrival order carrying the new full count. A window with no on-time rows takes its
    first tolerated row as its first result. Rows beyond the lateness are dropped.
    Columns: keys, ``window_start_ms``, ``window_end_ms``, ``n``, ``is_update``.
    """
    group = [*keys, "window_start_ms", "window_end_ms"]
    w = with_tumbling_window(df, time_ms, size_ms)
    last = F.col("window_end_ms") - F.lit(1)
    on_time = F.col(wm).isNull() | (F.col(wm) < last)
    tolerated = ~on_time & (F.col(wm) < last + F.lit(lateness_ms))
    w = w.withColumn("__status", F.when(on_time, 0).when(tolerated, 1).otherwise(2)).where("__status < 2")

    counts = w.where("__status = 0").groupBy(*group).agg(F.count(F.lit(1)).alias("__on_time"))
    rank = Window.partitionBy(*group).orderBy(*arrival_order)
    late = w.where("__status = 1").withColumn("__rank", F.row_number().over(rank))
    updates = late.join(counts, group, "left").select(
        *group,
        (F.coalesce(F.col("__on_time"), F.lit(0)) + F.col("__rank")).alias("n"),
        (F.col("__on_time").isNotNull() | (F.col("__rank") > 1)).alias("is_update"),
    )
    firsts = counts.select(*group, F.col("__on_time").alias("n"), F.lit(False).alias("is_update"))
    return firsts.unionByName(updates)
