"""Time-window aggregations: tumbling and sliding windows, keyed.

Windows are ``[start, end)``, aligned to the epoch, computed on epoch milliseconds and
emitted only when they hold a row. On tables a tumbling window is one arithmetic
projection plus a hash aggregate with map-side partial aggregation; a sliding window
assigns each row to ``size / slide`` windows with one ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_ms, ts_from_ms


def with_tumbling_window(df: DataFrame, time_ms: str, size_ms: int, prefix: str = "window") -> DataFrame:
    """Add ``<prefix>_start_ms`` and ``<prefix>_end_ms`` of the tumbling window holding each row."""
    start = floor_ms(F.col(time_ms), size_ms)
    return df.withColumn(f"{prefix}_start_ms", start).withColumn(
        f"{prefix}_end_ms", F.col(f"{prefix}_start_ms") + F.lit(size_ms)
    )


def with_sliding_windows(
    df: DataFrame, time_ms: str, size_ms: int, slide_ms: int, prefix: str = "window"
) -> DataFrame:
    """One row per (row, window) for every ``size_ms`` window, sliding by ``slide_ms``, holding it."""
    if size_ms % slide_ms:
        raise ValueError("size_ms must be a multiple of slide_ms")
    last_start = floor_ms(F.col(time_ms), slide_ms)
    starts = F.sequence(last_start - F.lit(size_ms - slide_ms), last_start, F.lit(slide_ms))
    return (
        df.withColumn(f"{prefix}_start_ms", F.explode(starts))
        .withColumn(f"{prefix}_end_ms", F.col(f"{prefix}_start_ms") + F.lit(size_ms))
    )


def window_bounds(prefix: str = "window") -> list[Column]:
    """Timestamp columns ``window_start`` and ``window_end`` from the millisecond bounds."""
    return [
        ts_from_ms(f"{prefix}_start_ms").alias("window_start"),
        ts_from_ms(f"{prefix}_end_ms").alias("window_end"),
    ]


PARTITION_BYTES = 8 << 20
"""Stored input per partition. Hash tables hold its rows at some fifteen times that size."""
PARTITION_ROWS = 400_000
"""Rows per partition where repeats are removed: well compressed files hold many in few bytes."""


def partitions_for(df: DataFrame) -> int:
    """How many partitions keep a task's share of ``df`` small, by the size of the files it reads."""
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in df.inputFiles()]
    size = sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
    return max(spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))


def dedup_within_groups(df: DataFrame, group: Sequence[str], id_col: str) -> DataFrame:
    """Keep one row per ``id_col`` inside each group, with no extra shuffle for the group.

    Copies of a row share its group, so hash-partitioning on the group puts all copies in
    one task; the duplicate removal and a later aggregation on the same group both reuse
    that one exchange. Its partitions grow in number with the input, not in size, for which
    the rows are counted first. Without a group, one row per ``id_col`` is kept in all.
    """
    partitions = max(partitions_for(df), -(-df.count() // PARTITION_ROWS))
    return df.repartition(partitions, *(group or [id_col])).dropDuplicates([*group, id_col])


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    size_ms: int,
    aggs: Sequence[Column],
    slide_ms: int | None = None,
    id_col: str | None = None,
) -> DataFrame:
    """Aggregate ``aggs`` per key and window; windows with no rows give no row.

    With ``id_col`` repeated deliveries of one id are counted once.
    """
    if slide_ms is None or slide_ms == size_ms:
        windowed = with_tumbling_window(df, time_ms, size_ms)
    else:
        windowed = with_sliding_windows(df, time_ms, size_ms, slide_ms)
    group = [*keys, "window_start_ms", "window_end_ms"]
    if id_col is not None:
        windowed = dedup_within_groups(windowed, group, id_col)
    return windowed.groupBy(*group).agg(*aggs)
