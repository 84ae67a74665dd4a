"""Time expressions on epoch milliseconds.

Windows and watermarks are computed on integer milliseconds so that alignment to the epoch
does not depend on the session time zone, and converted to timestamps only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The last millisecond of a timestamp, which counts microseconds in 64 bits.
MAX_TIME_MS = 9_223_372_036_854_775


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_from_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (an instant; independent of the session zone).

    Times beyond the range of timestamps, such as the end of a window around the last instant,
    become the nearest instant in range.
    """
    m = _c(ms)
    return F.timestamp_millis(F.when(m > MAX_TIME_MS, MAX_TIME_MS).when(m < -MAX_TIME_MS, -MAX_TIME_MS).otherwise(m))


def floor_ms(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the ``size_ms`` bucket holding ``ms``, aligned to the epoch plus ``offset_ms``."""
    m = _c(ms)
    return m - F.pmod(m - F.lit(offset_ms), F.lit(size_ms))
