"""Arrival-order watermarks on tables.

A stream's watermark after a row is the greatest event time seen so far minus a delay,
shared by all keys. On a stored arrival log the same value is a prefix maximum along
arrival order; ``operators.scan.prefix_scan`` computes it with balanced ranges instead of
a single-task window. A row sees the maximum over strictly earlier arrivals, so the
first row sees null (nothing is late yet).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Scan, prefix_scan


def arrival_max_before(
    df: DataFrame,
    time_ms: str,
    arrival_order: Sequence[str],
    out: str = "max_before_ms",
    num_ranges: int | None = None,
    copies_by: str | None = None,
) -> DataFrame:
    """Add ``out`` = greatest ``time_ms`` among rows strictly earlier in ``arrival_order``.

    With ``copies_by``, repeated deliveries (equal in that column) are kept once.
    """
    return prefix_scan(
        df, arrival_order, [Scan(out, "max", time_ms)], num_ranges=num_ranges, copies_by=copies_by
    )


def watermark_ms(max_before: Column | str, delay_ms: int) -> Column:
    """Bounded out-of-orderness watermark: greatest earlier time minus ``delay_ms``.

    An ascending-time watermark is the same with a delay of one millisecond.
    """
    m = F.col(max_before) if isinstance(max_before, str) else max_before
    return m - F.lit(delay_ms)


def union_watermark(
    df: DataFrame,
    feed_col: str,
    feeds: Sequence[str],
    time_ms: str,
    arrival_order: Sequence[str],
    delay_ms: int = 1,
    out: str = "watermark_ms",
    num_ranges: int | None = None,
) -> DataFrame:
    """Watermark of a union of feeds: the least of the feeds' own watermarks.

    Each feed's watermark is its greatest time among its own strictly earlier rows minus
    ``delay_ms``; the union's is null while any feed has no earlier row.
    """
    names = [f"__feed_max_{i}" for i in range(len(feeds))]
    scans = [
        Scan(name, "max", F.when(F.col(feed_col) == F.lit(feed), F.col(time_ms)))
        for name, feed in zip(names, feeds)
    ]
    scanned = prefix_scan(df, arrival_order, scans, num_ranges=num_ranges)
    all_seen = F.lit(True)
    for name in names:
        all_seen = all_seen & F.col(name).isNotNull()
    combined = F.when(all_seen, F.least(*[F.col(n) for n in names]) - F.lit(delay_ms))
    return scanned.withColumn(out, combined).drop(*names)
