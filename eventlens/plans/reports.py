"""Reports that operators read: episodes, sessions, health, audits and repairs.

Rows follow the rules of ``plans.readings`` and ``plans.events``: keys are compared exactly, and
repeated deliveries of a reading or action count once.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_ms, ts_from_ms
from eventlens.operators import lateness, timers
from eventlens.operators.custom import window_accumulate, window_apply
from eventlens.operators.scan import Scan, materialize, prefix_scan
from eventlens.operators.watermark import watermark_ms
from eventlens.operators.windows import dedup_within_groups, window_bounds, with_tumbling_window
from eventlens.plans.actions import actions
from eventlens.plans.events import events_with_max_before
from eventlens.plans.readings import FREEZING_C, is_valid, keyed_readings, raw_readings
from eventlens.sources.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def _is_finite(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def freezing_episodes(spark: SparkSession, root: str, threshold: float = FREEZING_C) -> DataFrame:
    """Each sensor's unbroken runs of freezing readings, as incidents with start and recovery.

    Running counts of run starts number the episodes, so a busy sensor is spread over tasks.
    ``recovered_ts`` is the time of the next reading after the run, null if there is none.
    """
    freezing = F.coalesce((F.col("temperature") < threshold) & ~F.isnan("temperature"), F.lit(False))
    rows = raw_readings(spark, root).where(is_valid()).select("reading_id", "sensor_id", "ts_ms", "temperature", freezing.alias("cold"))
    order = ["ts_ms", "reading_id"]
    before = prefix_scan(rows, order, [Scan("was_cold", "last", "cold")], keys=["sensor_id"], copies_by="reading_id")
    starts = F.col("cold") & ~F.coalesce("was_cold", F.lit(False))
    numbered = prefix_scan(before, order, [Scan("episode", "sum", starts.cast("long"))], keys=["sensor_id"], inclusive=True)
    cold = lambda c: F.when(F.col("cold"), F.col(c))
    found = numbered.where(F.col("episode") > 0).groupBy("sensor_id", "episode").agg(
        F.min(F.when(F.col("cold"), F.struct("ts_ms", "reading_id"))).alias("first"),
        F.max(cold("ts_ms")).alias("end_ms"),
        F.min(F.when(~F.col("cold"), F.col("ts_ms"))).alias("recovered_ms"),
        F.count_if("cold").alias("n"),
        F.min(cold("temperature")).alias("min_temp"),
    )
    return found.select(
        "sensor_id",
        F.col("first.reading_id").alias("first_reading_id"),
        ts_from_ms("first.ts_ms").alias("start_ts"),
        ts_from_ms("end_ms").alias("end_ts"),
        ts_from_ms("recovered_ms").alias("recovered_ts"),
        "n",
        "min_temp",
    )


def outlier_readings_per_window(
    spark: SparkSession, root: str, size_ms: int = 600_000, spreads: float = 5.0, min_rows: int = 5
) -> DataFrame:
    """Readings far off the median of their sensor's window, judged against all its readings.

    A window's median and the median distance from it need all of its rows at once, so each
    window goes to a table function; a sensor's rate bounds its size.
    """
    rows = keyed_readings(spark, root).where(_is_finite("temperature")).select("reading_id", "sensor_id", "ts_ms", "temperature")

    columns = ["reading_id", "sensor_id", "ts_ms", "temperature", "window_start_ms", "median_temp", "spread"]
    none = pd.DataFrame(columns=columns)

    def outliers(key: tuple, start: int, end: int, window: pd.DataFrame) -> pd.DataFrame:
        repeated = window["reading_id"].duplicated().to_numpy()
        if repeated.any():
            window = window[~repeated]
        values, middle = window["temperature"].to_numpy(), (len(window) + 1) // 2 - 1
        median = np.sort(values)[middle]
        off = np.abs(values - median)
        spread = np.sort(off)[middle]
        far = off > spreads * spread
        if len(window) < min_rows or not far.any():
            return none
        return window[far].assign(window_start_ms=start, median_temp=median, spread=spread)[columns]

    found = window_apply(
        rows, ["sensor_id"], "ts_ms", size_ms, outliers,
        "reading_id long, sensor_id string, ts_ms long, temperature double, window_start_ms long, median_temp double, spread double",
    )
    return found.select(
        "reading_id", "sensor_id", ts_from_ms("ts_ms").alias("ts"), "temperature",
        ts_from_ms("window_start_ms").alias("window_start"), "median_temp", "spread",
    )


class TenthsHistogram:
    """Counts of values rounded to tenths: small, and mergeable over any rows or windows."""

    def create(self) -> Counter:
        return Counter()

    def add(self, acc: Counter, values: pd.Series) -> Counter:
        acc.update((values * 10).round().astype(int).tolist())
        return acc

    def merge(self, a: Counter, b: Counter) -> Counter:
        return a + b

    def result(self, acc: Counter) -> list[float]:
        """Count, median and 95th percentile: the least value that so many do not exceed."""
        tenths = sorted(acc)
        upto = np.cumsum([acc[t] for t in tenths])
        return [float(upto[-1]), *(tenths[int(np.searchsorted(upto, q * upto[-1]))] / 10 for q in (0.5, 0.95))]


def temperature_quantiles_per_hour(spark: SparkSession, root: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Median and 95th percentile of each sensor's hourly temperatures, to a tenth of a degree.

    The histograms behind them merge, so a hot sensor ships a few of them per task and no rows.
    Columns: ``sensor_id``, ``window_start``, ``window_end``, ``n``, ``median_temp``, ``p95_temp``.
    """
    rows = keyed_readings(spark, root).where(_is_finite("temperature")).dropDuplicates(["reading_id"])
    found = window_accumulate(rows, ["sensor_id"], "ts_ms", "temperature", size_ms, TenthsHistogram(), "array<double>")
    n, median, p95 = (F.col("result")[i] for i in range(3))
    return found.select("sensor_id", *window_bounds(), n.cast("long").alias("n"), median.alias("median_temp"), p95.alias("p95_temp"))


def time_weighted_avg_per_hour(spark: SparkSession, root: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Each sensor's hourly mean temperature, each reading weighted by how long it held."""
    rows = keyed_readings(spark, root).where(_is_finite("temperature")).select("reading_id", "sensor_id", "ts_ms", "temperature")
    group = ["sensor_id", "window_start_ms", "window_end_ms"]
    once = dedup_within_groups(with_tumbling_window(rows, "ts_ms", size_ms), group, "reading_id")
    after = Window.partitionBy(*group).orderBy("ts_ms", "reading_id")
    held = once.withColumn("held_ms", F.coalesce(F.lead("ts_ms").over(after) - F.col("ts_ms"), F.lit(0)))
    totals = held.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.sum("held_ms").alias("covered_ms"),
        F.sum(F.col("temperature") * F.col("held_ms")).alias("weighted"),
        F.max_by("temperature", F.struct("ts_ms", "reading_id")).alias("last_temp"),
    )
    mean = F.when(F.col("covered_ms") > 0, F.try_divide("weighted", "covered_ms")).otherwise(F.col("last_temp"))
    return totals.select("sensor_id", *window_bounds(), "n", "covered_ms", mean.alias("avg_temp"))


def sensor_daily_health(spark: SparkSession, root: str, hold_ms: int = 1000) -> DataFrame:
    """Per sensor and day: volume, repeats, missing values, freezing, alerts, longest silence."""
    day = lambda ms: floor_ms(ms, DAY_MS).alias("day_ms")
    keyed = keyed_readings(spark, root)
    delivered = keyed.groupBy("sensor_id", day("ts_ms")).agg(F.count("*").alias("n_all"))
    scanned = prefix_scan(
        keyed.select("reading_id", "sensor_id", "ts_ms", "temperature"),
        ["ts_ms", "reading_id"], [Scan("previous_ms", "last", "ts_ms")], keys=["sensor_id"], copies_by="reading_id",
    )
    no_value = F.col("temperature").isNull() | F.isnan("temperature")
    days = scanned.groupBy("sensor_id", day("ts_ms")).agg(
        F.count("*").alias("n"),
        F.count_if(no_value).alias("n_no_value"),
        F.count_if(~no_value & (F.col("temperature") < FREEZING_C)).alias("n_freezing"),
        F.max(F.col("ts_ms") - F.col("previous_ms")).alias("longest_silence_ms"),
    )
    alerts = timers.rising_alerts(keyed, "sensor_id", "ts_ms", "temperature", "reading_id", hold_ms)
    rises = alerts.groupBy("sensor_id", day(F.col("alert_ms") - hold_ms)).agg(F.count("*").alias("n_alerts"))
    joined = days.join(delivered, ["sensor_id", "day_ms"]).join(rises, ["sensor_id", "day_ms"], "left")
    return joined.select(
        "sensor_id",
        F.date_from_unix_date((F.col("day_ms") / DAY_MS).cast("int")).alias("day"),
        "n",
        (F.col("n_all") - F.col("n")).alias("n_copies"),
        "n_no_value",
        "n_freezing",
        F.coalesce("n_alerts", F.lit(0)).alias("n_alerts"),
        "longest_silence_ms",
    )


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and hour, repeated deliveries and how long after the first arrival they came.

    The lags show how long ids must be remembered to recognise a repeat.
    """
    rows = read_table(spark, root, "reading_deliveries").where(F.col("sensor_id").isNotNull())
    arrivals = rows.withColumn("us", F.unix_micros("received_ts"))
    firsts = arrivals.groupBy("sensor_id", "message_id").agg(F.min("us").alias("first_us"), F.count("*").alias("rows"))
    hour = lambda: floor_ms(F.floor(F.col("first_us") / 1000), HOUR_MS).alias("hour_ms")
    group = ["sensor_id", "hour_ms"]
    readings = firsts.groupBy("sensor_id", hour()).agg(
        F.count("*").alias("n_readings"), F.count_if(F.col("rows") > 1).alias("n_repeated"), F.sum(F.col("rows") - 1).alias("n_repeats")
    )
    lag = F.floor((F.col("us") - F.col("first_us")) / 1000)
    repeated = arrivals.join(firsts.where(F.col("rows") > 1), ["sensor_id", "message_id"]).select("sensor_id", hour(), lag.alias("lag_ms"))
    lags = repeated.groupBy(*group, "lag_ms").agg(F.count("*").alias("n"))
    # The first arrivals themselves stand among the lags as zeros, one per repeated reading.
    counted = lags.join(readings, group).withColumn(
        "n", F.col("n") - F.when(F.col("lag_ms") == 0, F.col("n_repeated")).otherwise(0)
    ).where(F.col("n") > 0)
    upto = Window.partitionBy(*group).orderBy("lag_ms")
    enough = F.sum("n").over(upto) * 100 >= F.col("n_repeats") * 95
    sizes = counted.withColumn("enough", enough).groupBy(*group).agg(
        F.min(F.when(F.col("enough"), F.col("lag_ms"))).alias("p95_lag_ms"), F.max("lag_ms").alias("max_lag_ms")
    )
    return readings.join(sizes, group, "left").select(
        "sensor_id", ts_from_ms("hour_ms").alias("hour_start"), "n_readings", "n_repeated", "n_repeats", "p95_lag_ms", "max_lag_ms"
    )


def window_count_reconciliation(spark: SparkSession, root: str, delay_ms: int = 5000, size_ms: int = 10_000) -> DataFrame:
    """Event windows whose live count fell short through late events, with the full count.

    ``complete_ts`` is when the last missing event had arrived.
    """
    marked = events_with_max_before(spark, root).withColumn("wm", watermark_ms("max_before_ms", delay_ms))
    rows = with_tumbling_window(marked, "ts_ms", size_ms).withColumn("dropped", lateness.window_closed("window_end_ms", "wm"))
    counts = rows.groupBy("key", "window_start_ms", "window_end_ms").agg(
        F.count_if(~F.col("dropped")).alias("live_n"),
        F.count("*").alias("full_n"),
        F.max(F.when(F.col("dropped"), F.col("received_ts"))).alias("complete_ts"),
    )
    return counts.where(F.col("live_n") < F.col("full_n")).select("key", *window_bounds(), "live_n", "full_n", "complete_ts")


def user_session_report(spark: SparkSession, root: str, gap_ms: int = 600_000) -> DataFrame:
    """Each user's sessions, and how much browsing came before the first click.

    A session ends where more than ``gap_ms`` pass before the user's next action.
    """
    rows = actions(spark, root).where(F.col("ts_ms").isNotNull()).select("action_id", "user_id", "action", "ts_ms")
    order = ["ts_ms", "action_id"]
    before = prefix_scan(rows, order, [Scan("previous_ms", "last", "ts_ms")], keys=["user_id"], copies_by="action_id")
    starts = F.coalesce(F.col("ts_ms") - F.col("previous_ms") > gap_ms, F.lit(True))
    is_click, is_browse = (F.coalesce(F.col("action") == a, F.lit(False)) for a in ("click", "browse"))
    clicks = F.when(is_click, F.col("ts_ms"))
    numbered = prefix_scan(before, order, [Scan("session", "sum", starts.cast("long"))], keys=["user_id"], inclusive=True)
    # Browses at one instant share a row, so a busy session stays small.
    instants = numbered.groupBy("user_id", "session", "ts_ms").agg(
        F.count("*").alias("n"), F.count_if(is_browse).alias("browses"), F.count_if(is_click).alias("clicks"), F.min(clicks).alias("click_ms")
    )
    sessions = instants.groupBy("user_id", "session").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.sum("n").alias("n_actions"),
        F.sum("browses").alias("n_browses"), F.sum("clicks").alias("n_clicks"), F.min("click_ms").alias("first_click_ms"),
    )
    clicked = sessions.where(F.col("first_click_ms").isNotNull()).select("user_id", "session", "first_click_ms")
    until = instants.join(clicked, ["user_id", "session"]).where(F.col("ts_ms") <= F.col("first_click_ms"))
    browsed = until.groupBy("user_id", "session").agg(F.sum("browses").alias("n_browses_before"))
    return sessions.join(browsed, ["user_id", "session"], "left").select(
        "user_id", ts_from_ms("start_ms").alias("session_start"), ts_from_ms("end_ms").alias("session_end"), "n_actions", "n_browses",
        "n_clicks", ts_from_ms("first_click_ms").alias("first_click_ts"), "n_browses_before",
    )


def command_cut_short_report(spark: SparkSession, root: str) -> DataFrame:
    """Gate commands whose opening an earlier command's expiry ended early, and the time lost.

    Any timer closes a sensor's gate, whoever opened it, and later commands may open it again
    before the command's own timer fires.
    """
    tables = (read_table(spark, root, name) for name in ("gate_commands", "controller_commands"))
    issued, controlled = (t.where(F.col("duration_ms") > 0) for t in tables)
    commands = issued.unionByName(controlled).select("command_id", "sensor_id", "ts_ms", (F.col("ts_ms") + F.col("duration_ms")).alias("due_ms"))

    # Next timer after each command: the least due time met so far, scanning time backwards.
    timer = commands.select("sensor_id", (-F.col("due_ms")).alias("back"), F.lit(1).alias("rank"), "command_id", "ts_ms", "due_ms", F.col("due_ms").alias("fires"))
    asked = commands.select("sensor_id", (-F.col("ts_ms")).alias("back"), F.lit(0).alias("rank"), "command_id", "ts_ms", "due_ms", F.lit(None).cast("long").alias("fires"))
    next_timer = prefix_scan(
        timer.unionByName(asked), ["back", "rank", "command_id"], [Scan("cut_ms", "min", "fires")], keys=["sensor_id"]
    ).where(F.col("rank") == 0)
    earliest = commands.groupBy("sensor_id", F.col("due_ms").alias("cut_ms")).agg(F.min("ts_ms").alias("issued_ms"))
    cut = next_timer.where(F.col("cut_ms") < F.col("due_ms")).join(earliest, ["sensor_id", "cut_ms"])
    cut = cut.where(F.col("issued_ms") <= F.col("ts_ms"))

    # How long each sensor's gate had been closed in all, at every instant it was switched.
    edges = commands.select("sensor_id", F.col("ts_ms").alias("at_ms"), F.lit(True).alias("opens")).unionByName(
        commands.select("sensor_id", F.col("due_ms").alias("at_ms"), F.lit(False).alias("opens"))
    )
    instants = edges.groupBy("sensor_id", "at_ms").agg(F.max("opens").alias("is_open"))
    last = Scan("last", "last", F.struct("at_ms", "is_open"))
    since = prefix_scan(instants, ["at_ms"], [last], keys=["sensor_id"])
    shut = F.when(~F.col("last.is_open"), F.col("at_ms") - F.col("last.at_ms")).otherwise(0)
    closed = prefix_scan(since, ["at_ms"], [Scan("closed_ms", "sum", shut)], keys=["sensor_id"], inclusive=True)
    closed_at = lambda c: closed.select("sensor_id", F.col("at_ms").alias(f"{c}_ms"), F.col("closed_ms").alias(f"closed_{c}"))
    found = cut.join(closed_at("cut"), ["sensor_id", "cut_ms"]).join(closed_at("due"), ["sensor_id", "due_ms"])
    return found.select(
        "command_id", "sensor_id", ts_from_ms("ts_ms").alias("ts"), ts_from_ms("due_ms").alias("due_ts"), ts_from_ms("cut_ms").alias("cut_ts"),
        (F.col("due_ms") - F.col("cut_ms")).alias("remaining_ms"), (F.col("closed_due") - F.col("closed_cut")).alias("lost_ms"),
    )


def concurrent_sessions_per_minute(spark: SparkSession, root: str, gap_ms: int = 600_000) -> DataFrame:
    """User sessions that began, that were open, and that were open at once, in every minute.

    Sessions are those of ``user_session_report``. A session's first action counts one more open session
    from its instant on, its last action one less after its own. Sums of these changes in order of time
    give the open sessions at any instant. Minutes without a change repeat the count before them.
    """
    minute = lambda ms: floor_ms(ms, 60_000)
    rows = actions(spark, root).where(F.col("ts_ms").isNotNull()).select("action_id", "user_id", "ts_ms")
    previous = Scan("previous_ms", "last", "ts_ms")
    firsts = prefix_scan(rows, ["ts_ms", "action_id"], [previous], keys=["user_id"], copies_by="action_id").where(
        F.coalesce(F.col("ts_ms") - F.col("previous_ms") > gap_ms, F.lit(True))
    )
    change = lambda df, at, began: df.select(F.col(at).alias("at_ms"), F.lit(began).alias("began"), F.lit(1 - began).alias("ended"))
    ends = change(firsts.where(F.col("previous_ms").isNotNull()), "previous_ms", 0)
    ends = ends.unionByName(change(rows.groupBy("user_id").agg(F.max("ts_ms").alias("last_ms")), "last_ms", 0))
    changes = change(firsts, "ts_ms", 1).unionByName(ends).groupBy("at_ms").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
    running = [Scan("open_before", "sum", F.col("began") - F.col("ended")), Scan("previous_ms", "last", "at_ms")]
    counted = prefix_scan(changes, ["at_ms"], running).withColumn("open_before", F.coalesce("open_before", F.lit(0)))
    busy = counted.groupBy(minute("at_ms").alias("minute_ms")).agg(
        F.sum("began").alias("n_started"),
        (F.min_by("open_before", "at_ms") + F.sum("began")).alias("n_open"),
        F.max(F.col("open_before") + F.col("began")).alias("peak"),
    )
    after, until = minute("previous_ms") + 60_000, minute("at_ms") - 60_000
    between = counted.where((F.col("open_before") > 0) & (after <= until))
    between = between.select(F.explode(F.sequence(after, until, F.lit(60_000).cast("long"))).alias("minute_ms"), F.lit(0).cast("long").alias("n_started"),
                             F.col("open_before").alias("n_open"), F.col("open_before").alias("peak"))
    return busy.unionByName(between).select(ts_from_ms("minute_ms").alias("minute_start"), "n_started", "n_open", "peak")


def recent_avg_per_reading(spark: SparkSession, root: str, half_life_ms: int = 300_000) -> DataFrame:
    """Every reading beside its sensor's recent mean, in which a reading's weight halves every ``half_life_ms``.

    A weight relative to a fixed instant turns the fading mean into two running sums. The instant moves on
    every 72 half-lives, before the weights outgrow a double; each such block starts from the sums of the
    sensor's block before it. What is older weighs less than a double can tell.
    """
    block_ms = 72 * half_life_ms
    rows = keyed_readings(spark, root).where(_is_finite("temperature"))
    readings = F.collect_set(F.struct("reading_id", "temperature")).alias("readings")
    weight = F.pow(F.lit(2.0), (F.col("ts_ms") - F.col("block")) / half_life_ms)
    instants = materialize(
        rows.groupBy("sensor_id", "ts_ms").agg(readings).withColumn("block", floor_ms("ts_ms", block_ms)).withColumns({
            "weighted": weight * F.aggregate("readings", F.lit(0.0), lambda total, r: total + r["temperature"]),
            "weight": weight * F.size("readings"),
        }),
        "recent-avg",
    )
    group = ["sensor_id", "block"]
    sums = instants.groupBy(*group).agg(F.sum("weighted").alias("weighted"), F.sum("weight").alias("weight"))
    following = F.lead("block").over(Window.partitionBy("sensor_id").orderBy("block"))
    faded = F.pow(F.lit(2.0), (F.col("block") - F.col("following")) / half_life_ms)
    carried = sums.withColumn("following", following).where(F.col("following").isNotNull()).select(
        "sensor_id", F.col("following").alias("block"), (F.col("following") - 1).alias("ts_ms"),
        (F.col("weighted") * faded).alias("weighted"), (F.col("weight") * faded).alias("weight"),
    )
    scans = [Scan("total", "sum", "weighted"), Scan("weights", "sum", "weight")]
    summed = prefix_scan(instants.unionByName(carried, allowMissingColumns=True), ["ts_ms"], scans, keys=group, inclusive=True)
    return summed.select("sensor_id", "ts_ms", F.explode("readings").alias("reading"), (F.col("total") / F.col("weights")).alias("recent_avg")).select(
        "reading.reading_id", "sensor_id", ts_from_ms("ts_ms").alias("ts"), "reading.temperature", "recent_avg"
    )


def fast_clock_report(spark: SparkSession, root: str, delay_ms: int = 5000) -> DataFrame:
    """Sensors whose clock runs ahead of arrival, and the readings that this alone makes late.

    A reading is late if the shared watermark, ``delay_ms`` behind the greatest event time that arrived
    before it, has passed it. If the watermark without fast readings would not have, the reading is
    charged to the sensor that had set that greatest time.
    """
    rows = raw_readings(spark, root).where(F.col("ts_ms").isNotNull()).select("reading_id", "sensor_id", "ts_ms", "ingest_ts")
    ahead_us = F.col("ts_ms") * 1000 - F.unix_micros("ingest_ts")
    newest = F.struct("ts_ms", (-F.unix_micros("ingest_ts")).alias("arrival"), (-F.col("reading_id")).alias("id"), "sensor_id")
    scans = [Scan("newest", "max", newest), Scan("newest_slow_ms", "max", F.when(ahead_us <= 0, F.col("ts_ms")))]
    seen = prefix_scan(rows, ["ingest_ts", "reading_id"], scans, copies_by="reading_id")
    late = lambda greatest: F.coalesce(F.col("ts_ms") < F.col(greatest) - delay_ms, F.lit(False))
    made_late = late("newest.ts_ms") & ~late("newest_slow_ms")
    own = F.when(ahead_us > 0, F.struct("sensor_id", F.floor(ahead_us / 1000).alias("ahead_ms")))
    charged = F.when(made_late, F.struct("newest.sensor_id", F.lit(None).cast("long").alias("ahead_ms")))
    found = seen.select(F.explode(F.array_compact(F.array(own, charged))).alias("entry")).select("entry.*")
    return found.groupBy("sensor_id").agg(
        F.count("ahead_ms").alias("n_fast"), F.max("ahead_ms").alias("max_ahead_ms"), F.count_if(F.col("ahead_ms").isNull()).alias("n_made_late")
    )


# Jobs of this module that take (spark, root).
JOBS = (
    "freezing_episodes",
    "outlier_readings_per_window",
    "temperature_quantiles_per_hour",
    "time_weighted_avg_per_hour",
    "sensor_daily_health",
    "duplicate_delivery_report",
    "window_count_reconciliation",
    "user_session_report",
    "command_cut_short_report",
    "concurrent_sessions_per_minute",
    "recent_avg_per_reading",
    "fast_clock_report",
)
