"""Ordered prefix scans: running aggregates along a total order, globally or per key.

A running aggregate over an order ("the greatest event time among all earlier arrivals",
"the lowest temperature of this sensor so far") is a scan. Written as one analytic window
without ``partitionBy`` it would run in a single task, and with ``partitionBy(key)`` a hot
key would still land in one task. ``prefix_scan`` instead splits the ordered rows into
balanced ranges and finishes the scan in three distributed steps:

1. ``repartitionByRange`` over ``keys + order`` cuts the rows into ``n`` contiguous,
   sampled-balanced ranges (a hot key is spread over many ranges). The ranges are written
   once to the shared checkpoint folder, bucketed by range number, so every later pass
   sees the same range numbers even if an executor is lost and a stage is recomputed, and
   Spark knows the rows are already partitioned by range: steps 2 and 3 run without
   another exchange of the rows.
2. Each (range, key) segment is aggregated; a window over those segment rows, ordered by
   range number, gives the aggregate of all earlier ranges of the same key (the carry).
   Only the first key of a range can have rows in earlier ranges, so at most ``n - 1``
   carry rows exist; that bound is what makes the broadcast below safe.
3. A window partitioned by (range, key) computes the running aggregate inside each segment,
   and the broadcast carry is folded in.

Supported aggregates are the associative ones the jobs need: ``max``, ``min`` (Spark's
ordering, where NaN is larger than every number and nulls are skipped), ``sum``, ``count``,
``first`` and ``last`` (values of the first and last row in order, nulls included).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import scratch_path

KINDS = ("max", "min", "sum", "count", "first", "last")
_PART = "__range"
_NTH = "__range_number"
_ROWS = "__rows"
_CARRY_ROWS = "__carry_rows"
_LOCAL_ROWS = "__local_rows"
# The carry table has at most one row per range; refuse range counts whose carry could
# no longer be shipped to every task cheaply.
MAX_RANGES = 100_000


@dataclass(frozen=True)
class Scan:
    """One running aggregate: output column ``name`` = ``kind`` of ``column`` over the prefix."""

    name: str
    kind: str
    column: Column | str

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unsupported scan aggregate {self.kind!r}; use one of {KINDS}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _segment_agg(kind: str, v: str, order_struct: Column) -> Column:
    if kind == "max":
        return F.max(v)
    if kind == "min":
        return F.min(v)
    if kind == "sum":
        return F.sum(v)
    if kind == "count":
        return F.count(v)
    if kind == "first":
        return F.min_by(F.col(v), order_struct)
    return F.max_by(F.col(v), order_struct)


def _window_agg(kind: str, v: str) -> Column:
    if kind == "max":
        return F.max(v)
    if kind == "min":
        return F.min(v)
    if kind == "sum":
        return F.sum(v)
    if kind == "count":
        return F.count(v)
    if kind == "first":
        return F.first(v, ignorenulls=False)
    return F.last(v, ignorenulls=False)


def _merge_agg(kind: str, v: str) -> Column:
    """Aggregate of per-segment results over earlier segments."""
    if kind in ("sum", "count"):
        return F.sum(v)
    return _window_agg(kind, v)


def _combine(kind: str, carry: Column, local: Column, carry_rows: Column, local_rows: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return (
            F.when(carry.isNull(), local)
            .when(local.isNull(), carry)
            .otherwise(carry + local)
        )
    if kind == "first":
        return F.when(F.coalesce(carry_rows, F.lit(0)) > 0, carry).otherwise(local)
    return F.when(local_rows > 0, local).otherwise(carry)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back.

    Cuts the lineage: later passes read the stored rows instead of recomputing (and
    re-sampling) the plan that produced them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_bucketed(df: DataFrame, name: str, bucket_col: str, buckets: int) -> DataFrame:
    """Write ``df`` once as a table bucketed by ``bucket_col`` and read it back.

    Reading a bucketed table tells Spark the rows are already hash-partitioned by
    ``bucket_col``, so later aggregations and windows keyed by it need no exchange. The
    table is an external table over a fresh folder under the checkpoint folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    table = f"eventlens_{name.replace('-', '_')}_{path.rsplit('-', 1)[-1]}"
    df.write.mode("errorifexists").bucketBy(buckets, bucket_col).option("path", path).saveAsTable(table)
    stored = spark.table(table)
    # The analysed frame holds the resolved relation (its files and bucketing), so the
    # catalog entry made above is dropped again; dropping an external table keeps the files.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return stored


_labels: dict[int, list[int]] = {}


def bucket_labels(spark: SparkSession, n: int) -> list[int]:
    """For each of ``n`` buckets, an integer that a table bucketed by it puts there.

    Range numbers themselves would collide: some buckets would hold several ranges and others
    none. A bucket is the integer's ``hash`` modulo ``n``.
    """
    tried = 20 * n
    while n not in _labels:
        numbers = spark.range(tried).select(F.col("id").cast("int").alias("label"))
        found = numbers.groupBy(F.pmod(F.hash("label"), F.lit(n)).alias("bucket")).agg(F.min("label").alias("label")).collect()
        if len(found) == n:
            _labels[n] = [row.label for row in sorted(found)]
        tried *= 2
    return _labels[n]


def prefix_scan(
    df: DataFrame,
    order: Sequence[str],
    scans: Sequence[Scan],
    keys: Sequence[str] = (),
    inclusive: bool = False,
    num_ranges: int | None = None,
    copies_by: str | None = None,
) -> DataFrame:
    """Add one column per ``Scan``: its aggregate over the earlier rows of the same key.

    ``order`` must identify a row uniquely within a key. With ``inclusive=False`` the
    aggregate covers rows strictly before the row (null, or 0 for counts, for the first
    row); with ``inclusive=True`` it includes the row itself.

    With ``copies_by``, rows equal in that column are exact copies and are kept once.
    Copies share their keys and order, so they fall into the same range; the duplicate
    removal runs inside the stored ranges, without a shuffle of its own.
    """
    spark = df.sparkSession
    keys = list(keys)
    order = list(order)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not 1 <= n <= MAX_RANGES:
        raise ValueError(f"num_ranges must be between 1 and {MAX_RANGES}, got {n}")
    values = {f"__v{i}": _col(s.column) for i, s in enumerate(scans)}

    staged = (
        df.withColumns(values)
        .repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys + order])
        .withColumn(_NTH, F.spark_partition_id())
        .withColumn(_PART, F.get(F.array(*map(F.lit, bucket_labels(spark, n))), F.col(_NTH)))
    )
    if spark.conf.get("spark.sql.sources.bucketing.enabled", "true") == "true":
        staged = materialize_bucketed(staged, "prefix-scan", _PART, n)
    else:
        staged = materialize(staged, "prefix-scan")
    if copies_by is not None:
        staged = staged.dropDuplicates([_PART, copies_by])

    order_struct = F.struct(*[F.col(c) for c in order])
    segments = staged.groupBy(_PART, *keys).agg(
        F.any_value(_NTH).alias(_NTH),
        F.count(F.lit(1)).alias(_ROWS),
        *[_segment_agg(s.kind, v, order_struct).alias(v) for v, s in zip(values, scans)],
    )
    earlier = Window.partitionBy(*keys).orderBy(_NTH).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        segments.select(
            _PART,
            *keys,
            F.sum(_ROWS).over(earlier).alias(_CARRY_ROWS),
            *[_merge_agg(s.kind, v).over(earlier).alias(v + "_carry") for v, s in zip(values, scans)],
        )
        .where(F.col(_CARRY_ROWS) > 0)
    )

    cond = reduce(
        lambda a, b: a & b,
        [staged[c].eqNullSafe(carry[c]) for c in [_PART] + keys],
    )
    joined = staged.join(F.broadcast(carry), cond, "left").select(
        staged["*"], carry[_CARRY_ROWS], *[carry[v + "_carry"] for v in values]
    )

    end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = joined.withColumn(_LOCAL_ROWS, F.count(F.lit(1)).over(local))
    out = out.withColumns(
        {
            s.name: _combine(
                s.kind,
                F.col(v + "_carry"),
                _window_agg(s.kind, v).over(local),
                F.col(_CARRY_ROWS),
                F.col(_LOCAL_ROWS),
            )
            for v, s in zip(values, scans)
        }
    )
    drop = [_PART, _NTH, _CARRY_ROWS, _LOCAL_ROWS, *values, *[v + "_carry" for v in values]]
    return out.drop(*drop)
