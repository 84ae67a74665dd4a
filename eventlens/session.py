"""Session helpers: scratch storage for jobs that materialise intermediate tables.

Multi-pass operators (the ordered prefix scans) write an intermediate table once so that
every later pass reads the same rows and partition numbers, even after an executor is lost.
That table lives in the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the folder set through ``setCheckpointDir``). Only a
    local-mode session without one gets a fresh folder of its own, because there the local
    disk is the whole cluster; a cluster session without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "eventlens writes intermediate tables there"
        )
    root = tempfile.mkdtemp(prefix="eventlens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


_scratch: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one intermediate table."""
    path = f"{checkpoint_root(spark)}/eventlens/{name}-{uuid.uuid4().hex}"
    _scratch.append(path)
    return path


def remove_scratch(spark: SparkSession) -> None:
    """Delete every table that this process has written under ``scratch_path`` so far.

    Call it once the results are stored elsewhere: frames still reading such a table fail
    afterwards, and so do jobs' outputs for which no folder was named.
    """
    jvm = spark.sparkContext._jvm
    while _scratch:
        path = jvm.org.apache.hadoop.fs.Path(_scratch.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
