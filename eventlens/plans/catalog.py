"""Catalog of the ready jobs by name, for the command line and for discovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import actions, attributes, events, readings, reports, text


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Table jobs: every function of the plan modules taking ``(spark, root)``."""
    jobs = {}
    for module in (readings, reports, events, text, actions, attributes):
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs


def streaming_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Streaming jobs of ``eventlens.streaming.jobs``."""
    from eventlens.streaming import jobs as streaming

    return {name: getattr(streaming, name) for name in streaming.JOBS}
