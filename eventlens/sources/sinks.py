"""Result sinks: routed side outputs, keyed upserts and id-keyed appends.

Plain Parquet folders stand in for a table format with MERGE; each writer documents the
guarantee it gives (idempotent replays, one row per key).
"""

from __future__ import annotations

from collections.abc import Sequence
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def write_routed(df: DataFrame, path: str, route_col: str = "output", mode: str = "overwrite") -> None:
    """Write every route of a ``tag_route``-tagged frame in one job, one folder per route."""
    df.write.mode(mode).partitionBy(route_col).parquet(path)


def read_route(spark: SparkSession, path: str, route: str, schema: str, route_col: str = "output") -> DataFrame:
    """Read the columns ``schema`` of one route back, from that route's folder alone.

    A route that received no rows has no folder and gives an empty frame.
    """
    folder = f"{path}/{route_col}={route}"
    if table_exists(spark, folder):
        return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _folders(spark: SparkSession, path: str, label: str) -> list[int]:
    """Numbers ``n`` of the folders ``label=n`` under ``path``, in order."""
    fs, folder = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name[len(label) + 1 :]) for name in names if name.startswith(f"{label}="))


def _manifest(spark: SparkSession, path: str) -> tuple[int, list]:
    """The number of the latest committed version of an upsert table, and which merge holds each bucket."""
    versions = [v for v in _folders(spark, path, "v") if table_exists(spark, f"{path}/v={v}/_SUCCESS")]
    if not versions:
        return -1, []
    return versions[-1], spark.read.schema(MANIFEST).parquet(f"{path}/v={versions[-1]}").collect()


MANIFEST = "bucket INT, merge STRING, buckets INT"
"""Rows of a version: a bucket, the merge that wrote it last, and how many buckets the table has."""


def _read_buckets(spark: SparkSession, path: str, manifest: list) -> DataFrame | None:
    folders = [f"{path}/merge={row.merge}/{BUCKET}={row.bucket}" for row in manifest]
    return spark.read.parquet(*folders) if folders else None


BUCKET = "__bucket"


def read_upsert_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Latest committed version of an upsert table, or None when nothing was written."""
    return _read_buckets(spark, path, _manifest(spark, path)[1])


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    newer: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``path`` by ``keys``.

    Per key the row with the greatest ``newer`` tuple wins, so replaying a batch of
    results changes nothing and the table never holds two rows for one key. Keys are hashed
    into ``buckets``, by default as many as the session has shuffle partitions when the table is
    made. A merge reads and rewrites only the buckets its updates reach, and then commits a
    version: a small list of which merge holds each bucket. Readers see committed versions only,
    so a failed merge leaves the previous version intact. One writer at a time may merge.

    Merging into an existing table reads ``updates`` twice; store them first if they are costly.
    """
    version, manifest = _manifest(spark, path)
    count = manifest[0].buckets if manifest else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    merged = updates
    if manifest:
        reached = {row[0] for row in updates.select(bucket).distinct().collect()}
        current = _read_buckets(spark, path, [row for row in manifest if row.bucket in reached])
        if current is not None:
            merged = current.unionByName(updates.select(*current.columns))
    # One exchange on the bucket serves the ranking and gives every bucket one file.
    rank = Window.partitionBy(BUCKET, *keys).orderBy(*[F.col(c).desc() for c in newer])
    latest = (
        merged.withColumn(BUCKET, bucket)
        .repartition(count, BUCKET)
        .withColumn("__rank", F.row_number().over(rank))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )
    merge = uuid.uuid4().hex
    latest.write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{path}/merge={merge}")
    written = _folders(spark, f"{path}/merge={merge}", BUCKET)
    kept = [tuple(row) for row in manifest if row.bucket not in written]
    spark.createDataFrame([*kept, *((b, merge, count) for b in written)], MANIFEST).coalesce(1).write.parquet(f"{path}/v={version + 1}")
    found = read_upsert_table(spark, path)
    return spark.createDataFrame([], updates.schema) if found is None else found


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def append_unseen(
    spark: SparkSession, rows: DataFrame, table: str, id_col: str, within: str, route_col: str = "output"
) -> str:
    """Insert-if-absent of ``rows`` into an id-keyed table, in one job.

    Copies of a row share its value of ``within``, such as its arrival hour, by which the table
    is partitioned. Rows whose ``id_col`` the table already holds under that value are skipped,
    so delivering rows again appends nothing and the table does not depend on the order of
    deliveries. Only the partitions that ``rows`` reach are read. The rows are written, split by
    ``route_col`` (for example clean and reject outputs), under a hidden pending folder and
    renamed to ``delivery=<id>`` once complete, so readers never see half a delivery. One writer
    at a time may merge into a table. Returns the delivery folder.
    """
    fresh = rows.dropDuplicates([id_col])
    fs, folder = _fs(spark, table)
    if fs.exists(folder):
        reached = [r[0] for r in rows.select(within).distinct().collect()]
        schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in (id_col, within))
        known = spark.read.schema(schema).parquet(table).where(F.col(within).isin(reached))
        fresh = fresh.join(known, [within, id_col], "left_anti")
    token = uuid.uuid4().hex
    pending, final = f"{table}/_pending-{token}", f"{table}/delivery={token}"
    fresh.write.mode("errorifexists").partitionBy(within, route_col).parquet(pending)
    move(spark, pending, final)
    return final


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, which makes everything in it visible at once."""
    fs, path = _fs(spark, source)
    if not fs.rename(path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)
