"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.frames import kind_of, materialise

THINNED_ROWS = 1_000_000
"""Links that a task looks at together; it bounds its memory."""


def components(links: DataFrame) -> DataFrame:
    """Assign every linked node to a root node of its component.

    ``links`` has two columns of node ids of one type; direction, repeats and loops do not
    matter. Returns ``node`` and ``root`` for each node that has a link to another.

    In each round every task replaces its own links by stars around nodes of lowest random rank.
    Every node then joins the centre of lowest rank among its stars, and links are redrawn between
    the joined nodes. The links left shrink by a constant factor per round, and a graph that fits in
    one task's share needs a single round. Neighbours are only aggregated, never gathered, which
    keeps nodes with very many links harmless.
    """
    a, b = links.columns
    left = materialise(_stars(links.select(F.col(a).alias("a"), F.col(b).alias("b")), 1))
    members: DataFrame | None = None
    for seed in range(1, 1000):
        ends = left.select(F.explode(F.array(F.struct(F.col("a").alias("node"), "a"), F.struct(F.col("b").alias("node"), "a"))).alias("end"))
        best = ends.select("end.*").groupBy("node").agg(F.min(F.struct(_rank("a", seed), "a")).alias("best"))
        joined = materialise(best.select("node", F.col("best.a").alias("root")))
        if members is None:
            members = joined
        else:
            step = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            members = materialise(members.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        redrawn = left
        for c in ("a", "b"):
            step = joined.select(F.col("node").alias(c), F.col("root").alias("next"))
            redrawn = redrawn.join(step, c).drop(c).withColumnRenamed("next", c)
        left = materialise(_stars(redrawn.select("a", "b"), seed + 1))
        if left.isEmpty():
            return members
    raise RuntimeError("components did not converge")


def _rank(node: str, seed: int) -> Column:
    return F.xxhash64(node, F.lit(seed)).alias(f"rank_{node}")


def _stars(links: DataFrame, seed: int) -> DataFrame:
    """Links from centres ``a`` to ``b`` that connect what the links of a task connect, without loops."""
    links = links.where(F.col("a") != F.col("b"))
    distinct = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    kind = kind_of(links, "a")
    return distinct.select("a", "b", _rank("a", seed), _rank("b", seed)).mapInArrow(_thin, f"a {kind}, b {kind}")


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= THINNED_ROWS:
            yield from _star_links(pa.Table.from_batches(held))
            held = []
    if held:
        yield from _star_links(pa.Table.from_batches(held))


def _star_links(links: pa.Table) -> list[pa.RecordBatch]:
    ends = pa.chunked_array([*links["a"].chunks, *links["b"].chunks]).combine_chunks().dictionary_encode()
    numbers, nodes = ends.indices.to_numpy(), ends.dictionary
    ranks = np.empty(len(nodes), np.int64)
    ranks[numbers] = np.concatenate((links["rank_a"].to_numpy(), links["rank_b"].to_numpy()))
    order = np.argsort(ranks)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    a, b = place[numbers].reshape(2, -1)
    root = np.arange(len(order))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    leaves = np.flatnonzero(root != np.arange(len(order)))
    return pa.table({"a": nodes.take(pa.array(order[root[leaves]])), "b": nodes.take(pa.array(order[leaves]))}).to_batches()
