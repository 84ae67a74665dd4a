"""Fingerprints of texts, against sets of their passages."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from eventlens.llm import text_sketches
from tests.llm.helpers import ODD_TEXTS, repeated, sentence


def passages(text: str | None) -> set[str]:
    return set(re.findall(r"[^\s.!?][^\n.!?]{0,199}[.!?]*", text or "", re.ASCII))


def versions() -> list[tuple[str | None, str | None]]:
    pick = random.Random(6)
    pairs = [(a, b) for a in ODD_TEXTS for b in ODD_TEXTS[::3]]
    for n in (1, 5, 30, 300, 3000):
        lines = [sentence(pick.randrange(10**9), 6).replace("\n", "") + "." for _ in range(n)]
        for changed in (0, 1, n // 2, n):
            other = [f"changed {i}." if i < changed else line for i, line in enumerate(lines)]
            pairs.append(("\n".join(lines), " ".join(pick.sample(other, n))))
    return pairs


def test_likeness_equals_that_of_the_passages(spark):
    pairs = versions()
    df = repeated(spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string").repartition(8))
    sets = df.select("id", *(text_sketches.digests(F.col(c)).alias(c) for c in "ab"))
    found = sets.select(
        "id", text_sketches.likeness(F.col("a"), F.col("b")).alias("likeness"), *(text_sketches.fingerprint(F.col(c)).alias(c) for c in "ab")
    )
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert len(rows) == 2 * len(pairs)
    for row in rows:
        a, b = map(passages, pairs[row.id])
        assert row.likeness == (len(a & b) / len(a | b) if a | b else 1)
        assert (row.a == row.b) == (a == b) and len(row.a) == 16 * text_sketches.PARTS * text_sketches.CELLS
