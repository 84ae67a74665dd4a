"""Parsing raw ``"<key> <time>"`` lines into keyed events, with a reject route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields, strict_long
from eventlens.functions.time import MAX_TIME_MS


def parse_key_time(
    df: DataFrame,
    line_col: str = "line",
    channel_col: str = "channel",
    seconds_channels: Sequence[str] = ("sec-a", "sec-b"),
    millis_channels: Sequence[str] = ("ms-a",),
) -> DataFrame:
    """Add ``key``, ``ts_ms`` and ``valid`` parsed from each line.

    A line is split at every single space (empty fields kept). It is valid when a second
    field exists and is an optional sign and ASCII digits within the 64-bit range; extra
    fields are ignored. ``key`` is the first field as written. The time is seconds on
    ``seconds_channels`` and milliseconds on ``millis_channels``; a line from any other
    channel is invalid because its unit is unknown.
    """
    fields = split_fields(line_col, " ")
    number = strict_long(F.get(fields, 1))
    channel = F.col(channel_col)
    ts_ms = (
        F.when(channel.isin(*seconds_channels), F.try_multiply(number, F.lit(1000)))
        .when(channel.isin(*millis_channels), number)
    )
    return (
        df.withColumn("__n", number)
        .withColumn("key", F.get(fields, 0))
        .withColumn("ts_ms", ts_ms)
        .withColumn(
            "valid",
            F.col("__n").isNotNull() & channel.isin(*seconds_channels, *millis_channels)
            & F.coalesce(F.abs("ts_ms") <= F.lit(MAX_TIME_MS), F.lit(False)),
        )
        .drop("__n")
    )
