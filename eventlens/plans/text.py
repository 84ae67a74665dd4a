"""Jobs over the ``text_lines`` table: tokens, word counts and per-task mapping.

Tokens are the pieces of a line split at every single ASCII white-space character, with
leading and interior empty tokens kept and trailing ones dropped; no case folding or
Unicode normalisation, so ``Word`` and ``word`` are different words.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import text as text_ops
from eventlens.operators.custom import map_with_context
from eventlens.sources.tables import read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept token: ``line_id``, 0-based ``pos`` and ``token``."""
    return text_ops.tokenize(lines(spark, root), "value", keep=["line_id"]).select("line_id", "pos", "token")


def word_count_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct word over all lines."""
    tokens = text_ops.tokenize(lines(spark, root), "value", token_col="word")
    return text_ops.word_count(tokens)


def word_count_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word per feed source."""
    tokens = text_ops.tokenize(lines(spark, root), "value", keep=["source"], token_col="word")
    return text_ops.word_count(tokens, by=["source"])


def batch_word_running_count(spark: SparkSession, root: str) -> DataFrame:
    """For every token occurrence (by line id, then position), its word's count so far.

    The batch entry-point job: tokenise, then a running count per word whose last value
    is the word's total.
    """
    tokens = text_ops.tokenize(lines(spark, root), "value", keep=["line_id"], token_col="word")
    return text_ops.running_word_count(tokens, ["line_id", "pos"]).select("line_id", "pos", "word", "n")


def trending_words_per_hour(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The words of each hour that occur most above what all earlier hours let expect.

    A word is expected to keep its share of all earlier words. Its score is the squared excess over
    the sum of both counts, so rare words need more than chance to rank. The first hour has no words
    to compare with, and ranks none.
    """
    hour = F.date_trunc("hour", "received_ts").alias("hour_start")
    tokens = text_ops.tokenize(lines(spark, root), "value", keep=[hour], token_col="word").where("word != ''")
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    words = text_ops.word_count(tokens, by=["hour_start"]).withColumn("before", F.sum("n").over(earlier.partitionBy("word")))
    hours = tokens.groupBy("hour_start").agg(F.count("*").alias("total")).withColumn("total_before", F.sum("total").over(earlier))
    # One row per hour: small enough for a broadcast and for one ordered window.
    expected = F.col("total") * F.coalesce("before", F.lit(0)) / F.col("total_before")
    excess = F.col("n") - F.col("expected")
    scored = words.join(F.broadcast(hours.where("total_before > 0")), "hour_start").withColumn("expected", expected).where("n > expected")
    scored = scored.withColumn("score", excess * excess / (F.col("n") + F.col("expected")))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("hour_start", "rank", "word", "n", "expected", "score")


class TaggingFunction:
    """Tags rows with the name of the task that handled them; counts setup and teardown."""

    def __init__(self) -> None:
        self.opened = 0
        self.closed = 0
        self.name = ""

    def open(self, task_name: str) -> None:
        self.opened += 1
        self.name = task_name

    def map(self, batch: pd.DataFrame, task_name: str) -> pd.DataFrame:
        return pd.DataFrame({"line_id": batch["line_id"], "value": batch["value"], "task": self.name})

    def close(self) -> None:
        self.closed += 1


def task_context_map(spark: SparkSession, root: str) -> DataFrame:
    """Every line tagged with the task that processed it, with per-task setup/teardown."""
    return map_with_context(
        lines(spark, root).select("line_id", "value"),
        TaggingFunction,
        "line_id bigint, value string, task string",
    )


# Jobs of this module that take (spark, root).
JOBS = (
    "tokenize_lines",
    "word_count_totals",
    "word_count_per_source",
    "batch_word_running_count",
    "task_context_map",
    "trending_words_per_hour",
)
