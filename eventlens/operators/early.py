"""Early (speculative) window results before a window closes, on tables.

A live job with an early-firing trigger emits a window's running count at regular
moments while it is open, then a final count at close. On a stored log those moments
are known in advance, so the results are a join of "open windows" with "firing moments"
plus a running count — no per-window Python and no timers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import with_tumbling_window


BLOCK_SIZES = [64**level for level in range(8)]


def span_blocks(low: Column, high: Column) -> Column:
    """Cut the whole numbers ``low`` to ``high`` into few aligned blocks of ``BLOCK_SIZES``.

    Every number of the span lies in exactly one of the blocks, and ``point_blocks`` names all
    blocks a number can lie in. An equality join on the two finds the numbers in a span.
    """

    def inside(size: int) -> tuple[Column, Column]:
        return F.ceil(low / F.lit(size)), F.floor((high + 1) / F.lit(size)) - 1

    def blocks(level: int, first: Column, last: Column) -> Column:
        numbers = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda n: F.struct(F.lit(level).alias("level"), n.alias("number")))

    parts = []
    for level, size in enumerate(BLOCK_SIZES):
        first, last = inside(size)
        if level + 1 == len(BLOCK_SIZES):
            parts.append(blocks(level, first, last))
            continue
        outer_first, outer_last = inside(size * 64)
        covered = outer_first <= outer_last
        parts.append(blocks(level, first, F.when(covered, outer_first * 64 - 1).otherwise(last)))
        parts.append(blocks(level, F.when(covered, (outer_last + 1) * 64).otherwise(last + 1), last))
    return F.concat(*parts)


def point_blocks(point: Column) -> Column:
    """The block of each size that holds a whole number."""
    return F.array(
        *(
            F.struct(F.lit(level).alias("level"), F.floor(point / F.lit(size)).alias("number"))
            for level, size in enumerate(BLOCK_SIZES)
        )
    )


def early_counts_event_time(
    events: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    max_before: str,
    tick_id: str,
    size_ms: int,
    tick_ms: int = 1000,
    lag_ms: int = 1,
    open_windows: DataFrame | None = None,
) -> DataFrame:
    """Running counts of open windows whenever the watermark enters a new tick, then finals.

    ``events`` carry ``max_before`` (greatest earlier time in arrival order, null for the
    first row; see ``operators.watermark``). The watermark before a row is
    ``max_before - lag_ms``; after it, the same including the row's own time. A row is
    accepted unless its window had closed (``end - 1 <= wm_before``). A *tick* is a row
    after which the watermark lies in a later ``tick_ms`` period (and the first row). At a
    tick, every window with an accepted row at or before it emits its accepted count so far
    when ``next(wm_before) < end``, where ``next`` is the first tick boundary strictly
    after. Finally each window emits its full count once, with ``is_final`` true.

    Ticks have strictly increasing watermark periods, so the period ``sb`` of a tick's
    watermark identifies it; a row belongs before the first tick whose period is at least
    its own watermark period. Each window joins the ticks in the span of periods it can fire
    in (``span_blocks``), so the work follows the results and not the time a window
    stays open.

    ``open_windows`` are those still open after earlier events: keys, ``window_start_ms``,
    ``window_end_ms`` and ``n``. They go on from that count, and emit at ticks without new rows too.
    Columns: keys, ``window_start_ms``, ``window_end_ms``, ``tick_id``, ``n``, ``is_final``.
    """
    group = [*keys, "window_start_ms", "window_end_ms"]
    wm_before = F.col(max_before) - F.lit(lag_ms)
    wm_after = F.greatest(F.col(max_before), F.col(time_ms)) - F.lit(lag_ms)
    period_after = F.floor(wm_after / F.lit(tick_ms))
    rows = with_tumbling_window(events, time_ms, size_ms).select(
        *group,
        F.col(tick_id).alias("__tick_id"),
        F.coalesce(F.floor(wm_before / F.lit(tick_ms)), period_after - F.lit(1)).alias("__sb"),
        (F.col(max_before).isNull() | (period_after > F.floor(wm_before / F.lit(tick_ms)))).alias(
            "__is_tick"
        ),
        (F.col(max_before).isNull() | (F.col("window_end_ms") - F.lit(1) > wm_before)).alias(
            "__accepted"
        ),
    )
    ticks = rows.where("__is_tick").select("__sb", "__tick_id")
    accepted = rows.where("__accepted")
    per_period = accepted.groupBy(*group, "__sb").agg(F.count(F.lit(1)).alias("__cnt"))
    if open_windows is not None:
        # They stand before the first of the new rows, so before every new tick.
        first = rows.agg(F.coalesce(F.min("__sb"), F.lit(0))).first()[0]
        per_period = per_period.unionByName(open_windows.select(*group, F.lit(first).cast("bigint").alias("__sb"), F.col("n").alias("__cnt")))
    windows = per_period.groupBy(*group).agg(
        F.min("__sb").alias("__lo"), F.sum("__cnt").alias("__total")
    )
    hi = F.floor((F.col("window_end_ms") - F.lit(1)) / F.lit(tick_ms)) - F.lit(1)
    spans = windows.where(F.col("__lo") <= hi).select(*group, F.explode(span_blocks(F.col("__lo"), hi)).alias("__block"))
    points = ticks.select("__sb", "__tick_id", F.explode(point_blocks(F.col("__sb"))).alias("__block"))
    firing = spans.join(points, "__block").select(
        *group, "__sb", "__tick_id", F.lit(0).cast("bigint").alias("__cnt")
    )
    counts = per_period.select(*group, "__sb", F.lit(None).cast("bigint").alias("__tick_id"), "__cnt")
    running = Window.partitionBy(*group).orderBy(
        "__sb", F.col("__tick_id").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    early = (
        firing.unionByName(counts)
        .withColumn("n", F.sum("__cnt").over(running))
        .where(F.col("__tick_id").isNotNull())
        .select(*group, F.col("__tick_id").alias("tick_id"), "n", F.lit(False).alias("is_final"))
    )
    final = windows.select(
        *group,
        F.lit(None).cast("bigint").alias("tick_id"),
        F.col("__total").alias("n"),
        F.lit(True).alias("is_final"),
    )
    return early.unionByName(final)


def early_counts_clock(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    tick_ms: int = 1000,
) -> DataFrame:
    """Per window of ``time_col`` (a timestamp), the count so far at every tick of the clock.

    For each window, at every whole tick ``s`` with ``first < s < end`` it emits ``n`` =
    rows with time before ``s``, even when unchanged, then once at ``end`` with all rows and
    ``is_final`` true. A window holds at most ``size / tick`` tick periods, so per-window
    lists stay bounded whatever the data volume.
    Columns: keys, ``window_start``, ``window_end``, ``emit_ts``, ``n``, ``is_final``.
    """
    if size_ms % tick_ms:
        raise ValueError("size_ms must be a multiple of tick_ms")
    us = F.unix_micros(F.col(time_col))
    size_us, tick_us = size_ms * 1000, tick_ms * 1000
    staged = rows.select(
        *keys,
        (us - F.pmod(us, F.lit(size_us))).alias("__start"),
        (us - F.pmod(us, F.lit(tick_us))).alias("__period"),
        us.alias("__t"),
    )
    per_period = staged.groupBy(*keys, "__start", "__period").agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__t").alias("__first")
    )
    windows = per_period.groupBy(*keys, "__start").agg(
        F.min("__first").alias("__first"),
        F.sum("__cnt").alias("__total"),
        F.collect_list(F.struct("__period", "__cnt")).alias("__periods"),
    )
    end = F.col("__start") + F.lit(size_us)
    first_tick = F.col("__first") - F.pmod(F.col("__first"), F.lit(tick_us)) + F.lit(tick_us)
    ticked = windows.where(first_tick < end).select(
        *keys,
        "__start",
        "__periods",
        F.explode(F.sequence(first_tick, end - F.lit(tick_us), F.lit(tick_us))).alias("__s"),
    )
    early = ticked.select(
        *keys,
        "__start",
        F.col("__s").alias("__emit"),
        F.aggregate(
            F.filter("__periods", lambda p: p["__period"] < F.col("__s")),
            F.lit(0).cast("bigint"),
            lambda acc, p: acc + p["__cnt"],
        ).alias("n"),
        F.lit(False).alias("is_final"),
    )
    final = windows.select(*keys, "__start", end.alias("__emit"), F.col("__total").alias("n"), F.lit(True).alias("is_final"))
    return early.unionByName(final).select(
        *keys,
        F.timestamp_micros("__start").alias("window_start"),
        F.timestamp_micros(F.col("__start") + F.lit(size_us)).alias("window_end"),
        F.timestamp_micros("__emit").alias("emit_ts"),
        "n",
        "is_final",
    )
