"""Clusters around centroids, against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from eventlens.llm import centroids


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> dict[int, tuple]:
    usable = lambda v: v is not None and len(v) == 64 and None not in v and all(map(math.isfinite, v)) and max(map(abs, v)) < 2**21
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if usable(v)}
    drawn = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [kept[i] for i in drawn[:clusters]]
    squared = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    for left in range(rounds, -1, -1):
        found = {i: min((squared(v, c), k) for k, c in enumerate(centres)) for i, v in kept.items()}
        for k in range(len(centres) if left else 0):
            inside = [kept[i] for i in kept if found[i][1] == k]
            if inside:
                centres[k] = [sum(x) // len(inside) for x in zip(*inside)]
    inertia = [sum(d for d, c in found.values() if c == k) for k in range(len(centres))]
    return {i: (k, d, inertia[k], sum(inertia), centres[k]) for i, (d, k) in found.items()}


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(9, 64)) / 8
    vectors = [(middles[i % 9] + rng.normal(size=64) * 0.05).tolist() for i in range(300)]
    vectors += [None, [], [0.0] * 63, [0.5] * 65, [None] + [0.1] * 63, [math.nan] * 64, [math.inf] * 64, [1e300] * 64, [0.0] * 64]
    vectors += [[-1.5] * 64, [2.0**21 - 1] * 64, vectors[0], vectors[0], [round(x) / 8 for x in vectors[1]]]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(4)
    for clusters, rounds in ((16, 3), (3, 0), (1000, 1)):
        found = centroids.cluster_vectors(df, clusters=clusters, rounds=rounds).collect()
        expected = plain_clusters(rows, clusters, rounds)
        assert {r.vec_id: tuple(r)[1:] for r in found} == expected
        assert len(found) == len(expected)


def test_pivot_bounds_spare_comparisons():
    rng = np.random.default_rng(5)
    middles = rng.integers(-400, 400, size=(16, 64))
    vectors = middles[rng.integers(0, 16, 500)] + rng.integers(-5, 6, size=(500, 64))
    pivots = centroids.spread_out(middles, 8)
    cluster, squared = centroids.nearest(vectors, centroids.distance(vectors, pivots), middles, pivots)
    exact = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
    assert (squared == exact.min(axis=1)).all() and (cluster == exact.argmin(axis=1)).all()


def test_repeated_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [0.25] * 64)] * 3 + [(None, [0.5] * 64)], "vec_id long, embedding array<double>")
    rows = centroids.cluster_vectors(df).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in rows) == [(0, 0), (1, 0), (1, 0), (1, 0)]
    empty = centroids.cluster_vectors(df.limit(0))
    assert empty.columns == centroids.cluster_vectors(df).columns and empty.count() == 0
