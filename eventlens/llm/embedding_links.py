"""Near-duplicate embeddings: every pair above a cosine threshold, found with cover trees.

Vectors are only compared within their label. Each label's vectors are dealt into blocks of
bounded size, close ones together, and each pair of blocks that may hold a link is one unit of
work. It builds a cover tree per block (nested levels whose radii halve) and walks both trees at
once. The distance of two nodes' centres and their covering radii tell whether none of their
members are linked, all are, or their children must be looked at. Groups of near copies are
thus counted without listing their pairs.

Vectors that are null, empty, zero, or hold null or non-finite components link with nothing, and
neither do vectors without a label. Vectors of different length are never compared. Repeated
rows are vectors of their own that link with each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.frames import kind_of, materialise

BLOCK_ROWS = 2048
MAX_CENTRES = 1024
"""Most sampled vectors that blocks are formed around; it bounds what every task receives."""
SLACK = 1e-7
"""Distances are not trusted to be more exact than this. The distance of near copies carries an
error of some 3e-8, because their cosine is rounded; where a bound is this close to the threshold,
the vectors decide."""


class Node:
    """Vectors within ``radius`` of a centre, and the nodes of the next level that hold them."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray, reach: float) -> None:
        self.members, self.centre = members, members[0]
        distances = distance(vectors[members] @ vectors[self.centre])
        self.radius = float(distances.max())
        self.children: list[Node] = [self]
        if len(members) > 1 and self.radius > SLACK:
            while reach >= self.radius:
                reach /= 2
            self.children = [Node(vectors, m, reach / 2) for m in cover(vectors, members, reach)]
        self.centres = np.array([c.centre for c in self.children])
        self.radii = np.array([c.radius for c in self.children])

    @property
    def is_leaf(self) -> bool:
        return self.children[0] is self


def distance(cosine: np.ndarray) -> np.ndarray:
    """Euclidean distance of unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def cover(vectors: np.ndarray, members: np.ndarray, reach: float, step: int = 256) -> list[np.ndarray]:
    """Split members into groups around centres more than ``reach`` apart, the centre first."""
    groups: list[np.ndarray] = []
    while len(members):
        some = vectors[members[:step]]
        near = distance(some @ some.T) <= reach
        free, chosen = np.ones(len(some), bool), []
        for i in range(len(some)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i]
        distances = distance(vectors[members] @ some[chosen].T)
        distances[chosen] = 3
        distances[chosen, np.arange(len(chosen))] = -1
        closest = distances.argmin(axis=1)
        taken = distances[np.arange(len(members)), closest] <= reach
        order = np.lexsort((distances.min(axis=1), closest))
        order = order[taken[order]]
        groups += np.split(members[order], np.flatnonzero(np.diff(closest[order])) + 1)
        members = members[~taken]
    return groups


class Links:
    """Counts each vector's links and keeps enough of them to connect what is linked."""

    def __init__(self, size: int) -> None:
        self.counts = np.zeros(size, np.int64)
        self.parent = np.arange(size)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return int(i)

    def join(self, members: np.ndarray, other: int) -> None:
        root = self.find(other)
        for i in members.tolist():
            self.parent[self.find(i)] = root

    def all_between(self, a: Node, b: Node) -> None:
        if a is b:
            self.counts[a.members] += len(a.members) - 1
        else:
            self.counts[a.members] += len(b.members)
            self.counts[b.members] += len(a.members)
            self.join(b.members, a.centre)
        self.join(a.members, b.centre)

    def by_vector(self, vectors: np.ndarray, a: Node, b: Node, least_cosine: float) -> None:
        """Compare the members of two nodes one by one."""
        linked = vectors[a.members] @ vectors[b.members].T >= least_cosine
        self.counts[a.members] += linked.sum(axis=1)
        self.counts[b.members] += linked.sum(axis=0)
        for i in np.flatnonzero(linked.any(axis=1)).tolist():
            self.join(b.members[linked[i]], a.members[i])


def traverse(vectors: np.ndarray, a: Node, b: Node, least_cosine: float, links: Links) -> None:
    """Find all links between the members of two nodes, or within one node."""
    limit, open_ = float(distance(np.float64(least_cosine))), [(a, b)]
    while open_:
        a, b = open_.pop()
        if a is b and (a.is_leaf or 2 * a.radius < limit - SLACK):
            links.all_between(a, a)
            continue
        cosine = vectors[a.centres] @ vectors[b.centres].T
        apart, radii = distance(cosine), a.radii[:, None] + b.radii
        if a is b:
            apart[np.tril_indices(len(apart))] = np.inf
            open_ += [(c, c) for c in a.children if len(c.members) > 1]
        for i, j in zip(*np.nonzero(apart - radii <= limit + SLACK)):
            p, q = a.children[i], b.children[j]
            if apart[i, j] + radii[i, j] < limit - SLACK:
                links.all_between(p, q)
            elif p.is_leaf and q.is_leaf:
                links.by_vector(vectors, p, q, least_cosine)
            else:
                open_.append((p, q))


def _units(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c) for c in columns))


def _compare(least_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows_a, data_a, rows_b, data_b in _units(batches, ("rows_a", "data_a", "rows_b", "data_b")):
            rows, n = rows_a.values.to_numpy(), len(rows_a.values)
            vectors = np.frombuffer(data_a.as_py(), np.float64).reshape(n, -1)
            if data_b.is_valid:
                rows = np.concatenate((rows, rows_b.values.to_numpy()))
                vectors = np.concatenate((vectors, np.frombuffer(data_b.as_py(), np.float64).reshape(-1, vectors.shape[1])))
            a = Node(vectors, np.arange(n), 2.0)
            b = Node(vectors, np.arange(n, len(rows)), 2.0) if data_b.is_valid else a
            links = Links(len(rows))
            traverse(vectors, a, b, least_cosine, links)
            hit = np.flatnonzero(links.counts)
            roots = np.array([links.find(i) for i in hit.tolist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rows[hit], links.counts[hit], rows[roots])], ["row", "n_links", "other"]
            )

    return compare


def _unit_vectors(centres: np.ndarray | None):
    """Scale vectors to unit length in double precision and name the closest centre."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, cells = [], []
            for vector in batch.column("vector"):
                x = np.array(vector.as_py() or [], np.float64)
                top = np.abs(x).max(initial=0)
                x = x / top if 0 < top < np.inf else np.zeros(0)
                x = x / np.linalg.norm(x) if len(x) else x
                data.append(x.tobytes() if len(x) else None)
                cells.append(int((centres @ x).argmax()) if centres is not None and len(x) == centres.shape[1] else 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "id", "label")), pa.array(cells, pa.int32()), pa.array(data, pa.binary())],
                ["row", "id", "label", "cell", "data"],
            )

    return scale


def _gather(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("row")
    vectors = np.stack([np.frombuffer(x.as_py(), np.float64) for x in rows["data"]])
    centre = vectors.mean(axis=0)
    radius = float(np.linalg.norm(vectors - centre, axis=1).max())
    ids = {c: rows[c][:1] for c in ("label", "size", "cell", "part")}
    return pa.table({**ids, "centre": [centre], "radius": [radius], "rows": [rows["row"].to_numpy()], "data": [vectors.tobytes()]})


def link_embeddings(
    df: DataFrame,
    *,
    least_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns one row per vector: the id column, ``n_links`` (vectors linked with it directly)
    and ``component_id`` (the smallest id reachable by links, itself included).
    """
    given = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    sizes = given.where(F.col("label").isNotNull()).groupBy("label").count()
    count, largest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    wanted = min(MAX_CENTRES, largest // block_rows)  # more would cut the labels into needlessly small blocks
    sample = given.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)))
    sample = sample.sample(min(1.0, 4 * wanted / max(count, 1)), 1).limit(wanted).collect() if wanted > 1 else []
    centres = np.array([r.vector for r in sample if len(r.vector) == len(sample[0].vector)], np.float64) if sample else None
    kinds = {c: kind_of(given, c) for c in ("id", "label")}
    vectors = materialise(
        given.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _unit_vectors(centres), f"row long, id {kinds['id']}, label {kinds['label']}, cell int, data binary"
        )
    )

    usable = vectors.where(F.col("data").isNotNull() & F.col("label").isNotNull()).withColumn("size", F.octet_length("data"))
    cell = ["label", "size", "cell"]
    parts = usable.groupBy(cell).agg(F.ceil(F.count("*") / block_rows).alias("parts"))
    dealt = usable.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    blocks = materialise(
        # Dealt anew by part: the join's partitioning by cell would leave a large cell in one task.
        dealt.select("row", "data", *cell, "part").repartition(*cell, "part").groupBy(*cell, "part").applyInArrow(
            _gather,
            f"label {kinds['label']}, size int, cell int, part long, centre array<double>, radius double, rows array<long>, data binary",
        )
    ).withColumn("block", F.struct("cell", "part"))
    heads = blocks.select("label", "size", "block", "centre", "radius")
    a, b = (heads.select("label", "size", *(F.col(c).alias(f"{c}_{x}") for c in ("block", "centre", "radius"))) for x in "ab")
    squares = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
    limit = float(distance(np.float64(least_cosine))) + SLACK
    close = F.sqrt(squares) <= F.col("radius_a") + F.col("radius_b") + limit
    units = a.join(b, ["label", "size"]).where((F.col("block_a") <= F.col("block_b")) & close).select("label", "size", "block_a", "block_b")
    body = lambda x: blocks.select("label", "size", *(F.col(c).alias(f"{c}_{x}") for c in ("block", "rows", "data")))
    same = F.col("block_a") == F.col("block_b")
    filled = units.join(body("a"), ["label", "size", "block_a"]).join(body("b"), ["label", "size", "block_b"])
    found = materialise(
        filled.select("rows_a", "data_a", "rows_b", F.when(~same, F.col("data_b")).alias("data_b")).mapInArrow(
            _compare(least_cosine), "row long, n_links long, other long"
        )
    )

    roots = components(found.select("row", "other")).withColumnRenamed("node", "row")
    counts = found.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    rooted = vectors.select("row", "id").join(counts, "row", "left").join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    smallest = materialise(rooted.groupBy("root").agg(F.min("id").alias("component_id")))
    return rooted.join(smallest, "root").select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id")
