"""Jobs over the ``user_actions`` clickstream: expansion and click-to-browse joins.

Clicks are actions exactly ``click`` and browses exactly ``browse`` (case and spaces
matter). Repeated deliveries share ``action_id`` and are joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import ts_from_ms
from eventlens.operators import joins
from eventlens.operators.scan import Scan, prefix_scan
from eventlens.operators.transforms import copies_by_value, expand_rows
from eventlens.sources.tables import read_table

LOOKBACK_MS = 600_000


def actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_actions")


def clicks_and_browses(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Clicks and browses with an event time, repeats not yet removed.

    The action filter is pushed into the scan, so each side reads and shuffles only its
    own rows; the joins remove repeated deliveries inside their own exchanges.
    """
    rows = actions(spark, root).where(F.col("ts_ms").isNotNull())
    clicks = rows.where(F.col("action") == "click").select(
        "user_id", F.col("action_id").alias("click_id"), F.col("ts_ms").alias("click_ms")
    )
    browses = rows.where(F.col("action") == "browse").select(
        "user_id", F.col("action_id").alias("browse_id"), F.col("ts_ms").alias("browse_ms")
    )
    return clicks, browses


def click_expand(spark: SparkSession, root: str) -> DataFrame:
    """Each action emitted twice if ``click``, once if ``browse``, otherwise dropped."""
    rows = actions(spark, root).select("action_id", "user_id", "action")
    return expand_rows(rows, copies_by_value(F.col("action"), {"click": 2, "browse": 1}))


def click_browse_interval_join(spark: SparkSession, root: str, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Each click paired with the same user's browses in ``[click - lookback, click]``."""
    clicks, browses = clicks_and_browses(spark, root)
    pairs = joins.interval_join(
        clicks, browses, ["user_id"], "click_ms", "browse_ms", -lookback_ms, 0, left_id="click_id", right_id="browse_id"
    )
    return pairs.select(
        "user_id", "click_id", "browse_id",
        ts_from_ms("click_ms").alias("click_ts"), ts_from_ms("browse_ms").alias("browse_ts"),
    )


def click_browse_pairs_per_user(spark: SparkSession, root: str, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Per user with a click: clicks, clicks with a recent browse, and pairs.

    The pairs are counted without being built. A running count of a user's browses is read at
    each click and at the start of its lookback; the difference is the click's pairs.
    """
    clicks, browses = clicks_and_browses(spark, root)
    clicks = clicks.dropDuplicates(["click_id"])

    def mark(rows: DataFrame, id_col: str, at: Column, rank: int) -> DataFrame:
        return rows.select("user_id", at.alias("t"), F.lit(rank).alias("rank"), F.col(id_col).alias("id"))

    marks = (
        mark(clicks, "click_id", F.col("click_ms") - lookback_ms, 0)
        .unionByName(mark(browses.dropDuplicates(["browse_id"]), "browse_id", F.col("browse_ms"), 1))
        .unionByName(mark(clicks, "click_id", F.col("click_ms"), 2))
    )
    is_browse = F.when(F.col("rank") == 1, 1)
    counted = prefix_scan(marks, ["t", "rank", "id"], [Scan("browses", "count", is_browse)], keys=["user_id"])
    per_click = (
        counted.where(F.col("rank") != 1)
        .groupBy("user_id", "id")
        .agg(F.sum(F.when(F.col("rank") == 2, F.col("browses")).otherwise(-F.col("browses"))).alias("pairs"))
    )
    return per_click.groupBy("user_id").agg(
        F.count("*").alias("n_clicks"), F.count_if(F.col("pairs") > 0).alias("n_matched_clicks"), F.sum("pairs").alias("n_pairs")
    )


def action_window_join(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Every click paired with every browse of the same user in the same tumbling window."""
    clicks, browses = clicks_and_browses(spark, root)
    pairs = joins.window_join(
        clicks, browses, ["user_id"], "click_ms", "browse_ms", size_ms, left_id="click_id", right_id="browse_id"
    )
    return pairs.select("user_id", ts_from_ms("window_start_ms").alias("window_start"), "click_id", "browse_id")


# Jobs of this module that take (spark, root).
JOBS = (
    "click_expand",
    "click_browse_interval_join",
    "click_browse_pairs_per_user",
    "action_window_join",
)
