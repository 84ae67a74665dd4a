"""Clusters of vectors around centroids, in exact integer arithmetic.

Components are scaled and rounded down to integers, so that distances, sums and centroids are exact
and the result does not depend on how the rows are partitioned. The distance of every vector to a
few fixed pivots is computed once and stored beside it. In each round the triangle inequality turns
the differences of these distances into a lower bound for every centroid, and only centroids that
may still be the nearest are compared with the vector itself.

Vectors of another length, and vectors that are null or hold components that are null, not finite
or too large for 64-bit distances (``LARGEST`` after scaling), get no row. Repeated rows are vectors
of their own, and an empty table gives an empty result. If there are fewer vectors than clusters,
each starts a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.frames import kind_of, materialise

LARGEST = 2**27
SLACK = 1e-5
"""More than the rounding error of any distance below ``LARGEST`` times the root of 64 components."""


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.sqrt(np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1).astype(float))


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those chosen before it."""
    chosen = [0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(distance(vectors, vectors[chosen]).min(axis=1).argmax()))
    return vectors[chosen]


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance; the lower number wins a tie."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for known, pivot in zip(to_pivots.T, distance(centroids, pivots).T):
        np.maximum(bounds, np.abs(known[:, None] - pivot), out=bounds)
    order = bounds.argsort(axis=1, kind="stable")
    cluster = np.full(len(vectors), len(centroids))
    squared = np.full(len(vectors), np.iinfo(np.int64).max)
    open_ = np.arange(len(vectors))
    for nth in range(len(centroids)):
        tried = order[open_, nth]
        # Bounds grow along the order: a vector beyond its best distance is beyond it for good.
        near = bounds[open_, tried] - SLACK <= np.sqrt(squared[open_])
        open_, tried = open_[near], tried[near]
        found = ((vectors[open_] - centroids[tried]) ** 2).sum(axis=1)
        better = (found < squared[open_]) | (found == squared[open_]) & (tried < cluster[open_])
        cluster[open_[better]], squared[open_[better]] = tried[better], found[better]
    return cluster, squared


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _to_pivots(pivots: np.ndarray, scale: int):
    """Scale vectors to integers and measure their distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(scale * batch.column("vector").flatten().to_numpy().reshape(-1, pivots.shape[1])).astype(np.int64)
            stored = [pa.array([x.tobytes() for x in m], pa.binary()) for m in (vectors.astype(np.int32), distance(vectors, pivots))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *stored], ["id", "vector", "to_pivots"])

    return measure


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column("vector"), np.int32, centroids.shape[1]).astype(np.int64)
    return vectors, *nearest(vectors, _matrix(batch.column("to_pivots"), np.float64, len(pivots)), centroids, pivots)


def _sum_up(centroids: np.ndarray, pivots: np.ndarray):
    """Count and add up the vectors of each cluster."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors, cluster, _ = _assigned(batch, centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
        )

    return sum_up


def _assign(centroids: np.ndarray, pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, squared = _assigned(batch, centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(squared)], ["id", "cluster", "distance"])

    return assign


def _means(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; an empty cluster keeps its centroid."""
    parts = table.mapInArrow(_sum_up(centroids, pivots), "cluster int, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place")
    moved = centroids.copy()
    for row in totals.agg(F.sum("n").alias("n"), F.sum("value").alias("value")).where("n > 0").collect():
        moved[row.cluster, row.place] = row.value // row.n
    return moved


def cluster_vectors(
    df: DataFrame,
    *,
    clusters: int = 16,
    rounds: int = 3,
    components: int = 64,
    scale: int = 64,
    pivots: int = 8,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to the nearest of some centroids that were moved to their clusters' means.

    Centroids start at the vectors with the least SHA-256 hash of ``<seed>:<id>``. Each round assigns
    all vectors and moves the centroids. Returns per vector: the id column, ``cluster``, the squared
    ``distance`` to its centroid, the sums of distances over the cluster (``cluster_inertia``) and
    over all vectors (``inertia``; null beyond 64 bits), and the ``centroid`` in scaled integers.
    """
    given = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    given = given.where((F.size("vector") == components) & F.forall("vector", lambda x: F.abs(x) < LARGEST / scale))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = given.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    if not start:
        return df.sparkSession.createDataFrame(
            [],
            f"{id_col} {kind_of(given, 'id')}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>",
        )
    centroids = np.floor(scale * np.array([r.vector for r in start])).astype(np.int64)
    fixed = spread_out(centroids, pivots)
    kind = kind_of(given, "id")
    table = materialise(given.mapInArrow(_to_pivots(fixed, scale), f"id {kind}, vector binary, to_pivots binary"))
    for _ in range(rounds):
        centroids = _means(table, centroids, fixed)
    found = materialise(table.mapInArrow(_assign(centroids, fixed), f"id {kind}, cluster int, distance long"))
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    whole = lambda x: x if x < 2**63 else None
    rows = [(c, whole(total), whole(sum(sums.values())), centroids[c].tolist()) for c, total in sums.items()]
    about = df.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster, so it always fits a broadcast.
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
