"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Equal fingerprints are linked by grouping. For the distinct ones, multi-index hashing finds
every pair within the distance: fingerprints are cut into segments, and of two fingerprints
close to each other at least one segment is closer still. Each fingerprint looks up a small
Hamming ball around each of its segments in a table of all segments, and the complete
distance decides. Links are then grouped into connected components.

Null texts and texts without words have fingerprint zero, linked like any other. Repeated
rows share a component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.frames import id_and_text, kind_of, materialise

SEED = 42
BLOCK = 1 << 16
BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles; zero for a text without words.

    ASCII letters are lower-cased and words are runs without ASCII white space. A text of
    fewer words than a shingle counts as one shingle. A bit is set if it is set in the XXH64
    hashes of more than half of the shingles, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20), len(joined))
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    bounds = zip(starts[:n].tolist(), ends[len(ends) - n :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in bounds), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, BLOCK):
        octets = hashes[i : i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(df: DataFrame, *, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    texts = id_and_text(df, id_col, text_col)
    return texts.mapInArrow(hashed, f"id {kind_of(texts, 'id')}, fingerprint long")


class Segment(NamedTuple):
    """Some bits of a fingerprint and the radius of the ball to look up around them."""

    bits: int
    width: int
    radius: int

    def flips(self) -> list[int]:
        """Every change of at most ``radius`` of the bits."""
        own = [1 << i for i in range(BITS) if self.bits >> i & 1]
        return [sum(c) for r in range(self.radius + 1) for c in combinations(own, r)]


def plan_segments(count: int, max_bits: int) -> list[Segment]:
    """Segments and radii with the least work for ``count`` fingerprints.

    Fingerprints that differ in more than each segment's radius there would differ in the sum
    of (radius + 1) bits, which is set to ``max_bits`` + 1.
    """

    def cut(n: int) -> list[Segment]:
        edges = [BITS * i // n for i in range(n + 1)]
        radii = [(max_bits + 1 + i) // n - 1 for i in range(n)]
        return [Segment((1 << b) - (1 << a), b - a, r) for a, b, r in zip(edges, edges[1:], radii)]

    def work(plan: list[Segment]) -> float:
        return sum(sum(comb(s.width, r) for r in range(s.radius + 1)) * (1 + count / 2**s.width) for s in plan)

    return min((cut(n) for n in range(1, max_bits + 2)), key=work)


def close_pairs(distinct: DataFrame, count: int, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints at most ``max_bits`` bits apart.

    ``distinct`` has one column of ``count`` distinct fingerprints. A pair may come repeatedly.
    """
    signed = lambda x: F.lit(x - (1 << BITS) if x >> (BITS - 1) else x).cast("long")
    plan = plan_segments(count, max_bits)
    table = F.array(*(F.struct(F.lit(i).alias("segment"), signed(s.bits).alias("bits")) for i, s in enumerate(plan)))
    ball = F.array(
        *(
            F.struct(F.lit(i).alias("segment"), signed(s.bits).alias("bits"), signed(flip).alias("flip"), signed(flip & -flip).alias("lowest"))
            for i, s in enumerate(plan)
            for flip in s.flips()
        )
    )
    name = distinct.columns[0]
    # Of two fingerprints that differ by a flip, only the one without its lowest bit looks it up.
    unset = lambda x: x.lowest.bitwiseAND(F.col("a")) == 0
    probes = distinct.select(F.col(name).alias("a")).select("a", F.explode(F.filter(ball, unset)).alias("x"))
    probes = probes.select("a", "x.segment", F.col("a").bitwiseXOR(F.col("x.flip")).bitwiseAND(F.col("x.bits")).alias("key"), (F.col("x.flip") == 0).alias("same"))
    entries = distinct.select(F.col(name).alias("b")).select("b", F.explode(table).alias("y"))
    entries = entries.select("b", "y.segment", F.col("b").bitwiseAND(F.col("y.bits")).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = ~F.col("same") | (F.col("a") < F.col("b"))
    return probes.join(entries, ["segment", "key"]).where(near & once & (F.col("a") != F.col("b"))).select("a", "b")


def near_duplicates(
    df: DataFrame, *, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint every text and group those linked by close fingerprints.

    Returns one row per input row: the id column, ``fingerprint`` (a signed long) and
    ``component_id``, the smallest id that can be reached by links, itself included.
    """
    prints = materialise(fingerprints(df, shingle=shingle, id_col=id_col, text_col=text_col))
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    found = components(close_pairs(distinct.select("fingerprint"), distinct.count(), max_bits))
    rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    # Stored, so that the join has exchanges of its own and Spark can split a very large component.
    smallest = materialise(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one(df: DataFrame, *, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, with all its columns, of each group of near duplicates: that of smallest id.

    Rows that agree in id and text count as one document.
    """
    key = F.xxhash64(id_col, text_col)
    named = df.select(F.struct(F.col(id_col).alias("id"), key.alias("key")).alias("id"), F.col(text_col).alias("text"))
    groups = near_duplicates(named, shingle=shingle, max_bits=max_bits, id_col="id", text_col="text")
    chosen = groups.select(F.col("component_id.key").alias("key")).distinct()
    rows = df.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
