"""Text operators: tokenising lines and counting words, in total, per group and running.

Counting is a hash aggregate with map-side partial aggregation, so a very frequent word
is pre-summed in every task before the shuffle. The running count per word is an ordered
prefix scan over balanced ranges (``operators.scan``), so a word holding a large share of
all tokens is still counted by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import line_tokens
from eventlens.operators.scan import Scan, prefix_scan


def tokenize(
    df: DataFrame,
    text_col: str,
    keep: Sequence[str] = (),
    token_col: str = "token",
    pos_col: str = "pos",
) -> DataFrame:
    """One row per kept token of ``text_col`` with its 0-based position in the line."""
    return df.select(*keep, F.posexplode(line_tokens(text_col)).alias(pos_col, token_col))


def word_count(tokens: DataFrame, word_col: str = "word", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per distinct word (optionally per group ``by``) as ``n``."""
    return tokens.groupBy(*by, word_col).agg(F.count(F.lit(1)).alias("n"))


def running_word_count(
    tokens: DataFrame,
    order: Sequence[str],
    word_col: str = "word",
    num_ranges: int | None = None,
) -> DataFrame:
    """For every token occurrence, ``n`` = occurrences of the same word at or before it.

    ``order`` must identify an occurrence uniquely (for example line id and position).
    The last ``n`` of each word is its total.
    """
    return prefix_scan(
        tokens,
        order=order,
        scans=[Scan("n", "count", F.lit(1))],
        keys=[word_col],
        inclusive=True,
        num_ranges=num_ranges,
    )


def windowed_word_count(
    tokens: DataFrame, time_col: str, size: str, word_col: str = "word"
) -> DataFrame:
    """Occurrences per word per tumbling window of ``time_col`` (a timestamp column).

    Uses ``F.window`` so the same operator runs on a streaming DataFrame, where a
    watermark on ``time_col`` lets Spark close and emit windows.
    """
    return (
        tokens.groupBy(word_col, F.window(time_col, size).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            word_col,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n",
        )
    )
