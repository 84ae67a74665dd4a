"""User-function operators: a map with per-task setup and teardown, a user-defined
mergeable window aggregate, and a per-window table function.

These are the slow path, for logic that built-in expressions cannot state. All three run
Python on Arrow batches (``mapInPandas`` / ``applyInPandas``), never row-at-a-time UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventlens.operators.windows import partitions_for, with_tumbling_window


class TaskFunction(Protocol):
    """A per-task function: ``open`` once before the task's first batch, ``close`` once
    after its last (also when the task fails midway), ``map`` for every batch."""

    def open(self, task_name: str) -> None: ...

    def map(self, batch: pd.DataFrame, task_name: str) -> pd.DataFrame: ...

    def close(self) -> None: ...


def task_name() -> str:
    """Name of the running task: stage, partition and attempt, unique among concurrent tasks."""
    ctx = TaskContext.get()
    if ctx is None:
        return "driver"
    return f"stage-{ctx.stageId()}/partition-{ctx.partitionId()}/attempt-{ctx.attemptNumber()}"


def map_with_context(df: DataFrame, factory: Callable[[], TaskFunction], schema: str) -> DataFrame:
    """Apply a ``TaskFunction`` built once per task to every Arrow batch of that task.

    A task that receives no rows never opens the function.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = None
        name = task_name()
        try:
            for batch in batches:
                if fn is None:
                    fn = factory()
                    fn.open(name)
                yield fn.map(batch, name)
        finally:
            if fn is not None:
                fn.close()

    return df.mapInPandas(run, schema=schema)


class Accumulator(Protocol):
    """A mergeable aggregate over pandas batches: ``create`` an accumulator, ``add`` a
    batch of values to it, ``merge`` two accumulators, ``result`` of one."""

    def create(self) -> Any: ...

    def add(self, acc: Any, values: pd.Series) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> Any: ...


def window_accumulate(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    value: str,
    size_ms: int,
    agg: Accumulator,
    result_type: str,
    max_groups: int = 10_000,
) -> DataFrame:
    """User-defined aggregate per key and tumbling window, merged in two phases.

    Phase one folds every partition's rows into one accumulator per (key, window) with
    ``mapInPandas`` (the map-side combine); phase two shuffles only those partial
    accumulators by (key, window) and merges them with ``applyInPandas``. A hot key's
    window therefore ships a few partials per task, not all of its rows. A task that holds
    ``max_groups`` accumulators hands them on and starts anew, which bounds its memory.
    Columns: keys, ``window_start_ms``, ``window_end_ms``, ``result``.
    """
    import pickle

    group = [*keys, "window_start_ms", "window_end_ms"]
    staged = with_tumbling_window(df, time_ms, size_ms).select(*group, value)
    key_schema = ", ".join(f"{c} {staged.schema[c].dataType.simpleString()}" for c in group)

    def handed_on(accs: dict[tuple, Any]) -> pd.DataFrame:
        return pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()], columns=[*group, "__acc"])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for pdf in batches:
            for k, part in pdf.groupby(group, sort=False, dropna=False):
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, part[value])
            if len(accs) >= max_groups:
                yield handed_on(accs)
                accs = {}
        if accs:
            yield handed_on(accs)

    partials = staged.mapInPandas(partial, schema=f"{key_schema}, __acc binary")

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["__acc"]:
            a = pickle.loads(blob)
            acc = a if acc is None else agg.merge(acc, a)
        head = pdf.iloc[0]
        return pd.DataFrame([[*(head[c] for c in group), agg.result(acc)]], columns=[*group, "result"])

    return partials.groupBy(*group).applyInPandas(final, schema=f"{key_schema}, result {result_type}")


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    size_ms: int,
    fn: Callable[[tuple, int, int, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``fn(key, start_ms, end_ms, rows)`` once per key and tumbling window.

    ``fn`` sees all rows of the window and returns 0..n rows matching ``schema``. A window
    goes to one task, so its size is bounded by the key's rate times the window length. A task
    passes once over its rows in order of window, since a Spark group for each of many small
    windows would cost more than the calls themselves.
    """
    group = [*keys, "window_start_ms", "window_end_ms"]
    staged = with_tumbling_window(df, time_ms, size_ms)
    staged = staged.repartition(partitions_for(df), *group).sortWithinPartitions(*group)

    def call(window: pd.DataFrame) -> pd.DataFrame:
        key = tuple(window[k].iat[0] for k in keys)
        return fn(key, int(window["window_start_ms"].iat[0]), int(window["window_end_ms"].iat[0]), window.reset_index(drop=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the start of a window that may go on
        for batch in batches:
            if not len(batch):
                continue
            heads = pd.concat([held[-1][-1:], batch])[group] if held else batch[group]
            before = heads.shift()
            new = ~((heads == before) | (heads.isna() & before.isna())).all(axis=1).to_numpy()
            starts = np.flatnonzero(new[1:] if held else np.append(False, new[1:])).tolist()
            found = []
            for start, end in zip([0, *starts], [*starts, None]):
                held.append(batch[start:end])
                if end is not None:
                    found.append(call(pd.concat(held) if len(held) > 1 else held[0]))
                    held = []
            found = [rows for rows in found if len(rows)]
            if found:
                yield pd.concat(found)
        if held:
            yield call(pd.concat(held))

    return staged.mapInPandas(run, schema=schema)


__all__ = [
    "Accumulator",
    "TaskFunction",
    "map_with_context",
    "task_name",
    "window_accumulate",
    "window_apply",
]
