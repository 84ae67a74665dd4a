"""Row-level operators: projection, filtering, expansion, merging and routing.

All of them are narrow transformations (no shuffle) built from Column expressions, so a
chain of them compiles into one whole-stage-codegen span next to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Mapping[str, Column | str] | Sequence[Column | str]) -> DataFrame:
    """One output row per input row: named expressions or a list of columns."""
    if isinstance(columns, Mapping):
        return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()])
    return df.select(*columns)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the rows where ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def expand_rows(df: DataFrame, copies: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Emit each row ``copies`` times (0 drops it); ``copies`` is an integer expression.

    A repeated input row is expanded each time it occurs.
    """
    cols = list(columns or df.columns)
    rep = F.array_repeat(F.struct(*cols), F.coalesce(copies.cast("int"), F.lit(0)))
    return df.select(F.explode(rep).alias("__row")).select("__row.*")


def copies_by_value(value: Column, counts: Mapping[str, int]) -> Column:
    """Copy count looked up from an exact (case-sensitive, untrimmed) value; others give 0."""
    expr = F.lit(0)
    for text, n in counts.items():
        expr = F.when(value == F.lit(text), F.lit(n)).otherwise(expr)
    return expr


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge inputs of one schema by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("union_all needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def co_map(
    first: DataFrame,
    second: DataFrame,
    first_map: Sequence[Column],
    second_map: Sequence[Column],
) -> DataFrame:
    """Map two inputs to one schema, each with its own expressions, without pairing rows.

    ``n`` rows of ``first`` and ``m`` rows of ``second`` give ``n + m`` rows.
    """
    return first.select(*first_map).unionByName(second.select(*second_map))


def tag_route(df: DataFrame, routes: Mapping[str, Column], route_col: str = "output") -> DataFrame:
    """Tag each row with every route whose condition holds, one row per (row, route).

    The result feeds ``sources.sinks.write_routed``: one pass over the input writes all
    outputs (for example a main output and a side output) as partitions of one table.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in routes.items()])
    return df.withColumn(route_col, F.explode(F.filter(names, lambda x: x.isNotNull())))


def threshold_alarm(df: DataFrame, value: str, limit: float, flag: str = "is_alarm") -> DataFrame:
    """Flag rows whose ``value`` is strictly below ``limit`` (null and NaN are not alarms)."""
    v = F.col(value)
    return df.withColumn(flag, F.coalesce((v < F.lit(limit)) & ~F.isnan(v), F.lit(False)))
