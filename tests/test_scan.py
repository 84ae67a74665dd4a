"""Prefix scans against a brute-force evaluation over small built rows."""

from __future__ import annotations

import math
import random

import pytest

from eventlens.operators.scan import Scan, bucket_labels, prefix_scan


def _brute(rows, inclusive):
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for key, seq in by_key.items():
        for i, r in enumerate(seq):
            prefix = seq[: i + 1] if inclusive else seq[:i]
            vals = [p[3] for p in prefix if p[3] is not None]
            nums = [v for v in vals if not math.isnan(v)]
            mx = (math.nan if any(math.isnan(v) for v in vals) else max(vals)) if vals else None
            mn = (min(nums) if nums else (math.nan if vals else None))
            first = prefix[0][3] if prefix else None
            last = prefix[-1][3] if prefix else None
            out[r[4]] = (mx, mn, len(vals), first, last)
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("keyed", [False, True])
def test_prefix_scan_matches_brute_force(spark, inclusive, keyed):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None]) if keyed else None
        t = rnd.randint(0, 60)
        v = rnd.choice([None, float("nan"), -999.0, 0.0] + [float(rnd.randint(-50, 50))] * 8)
        rows.append((key, t, i, v, i))
    df = spark.createDataFrame(rows, "k string, t int, tie int, v double, id int")
    scans = [
        Scan("mx", "max", "v"),
        Scan("mn", "min", "v"),
        Scan("n", "count", "v"),
        Scan("first", "first", "v"),
        Scan("last", "last", "v"),
    ]
    got = prefix_scan(
        df, ["t", "tie"], scans, keys=["k"] if keyed else [], inclusive=inclusive, num_ranges=7
    ).collect()
    want = _brute(rows if keyed else [(None,) + r[1:] for r in rows], inclusive)
    assert len(got) == len(rows)
    for r in got:
        w = want[r["id"]]
        assert _same(r["mx"], w[0]), (r, w)
        assert _same(r["mn"], w[1]), (r, w)
        assert r["n"] == w[2], (r, w)
        assert _same(r["first"], w[3]), (r, w)
        assert _same(r["last"], w[4]), (r, w)


@pytest.mark.parametrize("n", [1, 8, 200])
def test_every_range_has_a_bucket_of_its_own(spark, n):
    labels = spark.createDataFrame([(x,) for x in bucket_labels(spark, n)], "label int")
    assert [r[0] for r in labels.selectExpr(f"pmod(hash(label), {n})").collect()] == list(range(n))
