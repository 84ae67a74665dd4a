"""Running aggregations: one output row per input row, in order within a key.

Associative aggregates (sum, count, min, max, first, last) are distributed prefix scans
(``operators.scan.prefix_scan``): a busy key is split over balanced ranges. A fold with an
arbitrary user function is sequential by nature; ``running_fold`` streams each key's rows
through one ``mapInPandas`` pass in order, with the accumulator carried across Arrow
batches, so no key is ever loaded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame

from eventlens.operators.scan import Scan, prefix_scan


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, tuple[str, Column | str]],
) -> DataFrame:
    """Add ``name`` = ``kind`` of a column over the key's rows up to and including each row.

    ``aggs`` maps output names to (kind, column) with kinds ``sum``, ``count``, ``min``,
    ``max``, ``first`` or ``last``; ``order`` must identify a row within a key.
    """
    scans = [Scan(name, kind, col) for name, (kind, col) in aggs.items()]
    return prefix_scan(df, order, scans, keys=keys, inclusive=True)


def running_fold(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fn: Callable[[dict, dict], dict],
    schema: str,
) -> DataFrame:
    """After every row of a key (in ``order``), emit the fold of the key's rows so far.

    The key's first row passes through unchanged; every later step emits
    ``fn(previous_result, row)``. Rows and results are dicts of the columns in ``schema``.
    """
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]
    rows = df.repartition(key).sortWithinPartitions(key, *order)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, started = None, None, False
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                if not started or rec[key] != current:
                    current, acc, started = rec[key], rec, True
                else:
                    acc = fn(acc, rec)
                out.append({c: acc.get(c) for c in columns})
            yield pd.DataFrame(out, columns=columns)

    return rows.mapInPandas(scan, schema=schema)
