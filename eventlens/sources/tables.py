"""Readers for the workload's raw tables.

Every table is read with a declared schema: no inference pass over the files, and a file
whose columns drift fails loudly instead of silently changing types downstream. Tables are
Parquet files named ``<table>.parquet`` in one folder (``root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Sensor readings in the collector's arrival order; ts_ms is the sensor's event time.
READINGS_SCHEMA = (
    "reading_id BIGINT, sensor_id STRING, ts_ms BIGINT, temperature DOUBLE, ingest_ts TIMESTAMP"
)
# Commands that open a sensor's gate for duration_ms from ts_ms.
GATE_COMMANDS_SCHEMA = "command_id BIGINT, sensor_id STRING, ts_ms BIGINT, duration_ms BIGINT"
# Free-text lines from line feeds.
TEXT_LINES_SCHEMA = "line_id BIGINT, source STRING, received_ts TIMESTAMP, value STRING"
# Raw "<key> <time>" lines from three channels.
EVENT_LINES_SCHEMA = "line_id BIGINT, channel STRING, received_ts TIMESTAMP, line STRING"
# Clickstream actions.
USER_ACTIONS_SCHEMA = "action_id BIGINT, user_id STRING, action STRING, ts_ms BIGINT"
# Weight and age records of persons on one feed.
PERSON_ATTRIBUTES_SCHEMA = "attr_id BIGINT, name STRING, kind STRING, value INT"
# Deliveries of readings over links that send again until answered; message_id names the reading.
READING_DELIVERIES_SCHEMA = (
    "delivery_id BIGINT, message_id BIGINT, sensor_id STRING, ts_ms BIGINT, temperature DOUBLE, received_ts TIMESTAMP"
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "gate_commands": GATE_COMMANDS_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "event_lines": EVENT_LINES_SCHEMA,
    "user_actions": USER_ACTIONS_SCHEMA,
    "person_attributes": PERSON_ATTRIBUTES_SCHEMA,
    "reading_deliveries": READING_DELIVERIES_SCHEMA,
    "controller_commands": GATE_COMMANDS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(root, name))


# Files read per micro-batch. Keyed state functions see one micro-batch of a key at a
# time, so bounding the batch bounds what any one group holds.
MAX_FILES_PER_TRIGGER = 100


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read table ``name`` as a stream.

    The source watches the table ``<name>.parquet``, one file or a folder of part files, and
    increments named ``<name>-<anything>.parquet`` beside it. Every new file becomes input of
    a micro-batch of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Newline-delimited text files as rows of ``value``, one per line, with their ``file``.

    With ``streaming`` the folder is watched and every new file becomes new input.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumn("file", F.input_file_name())
