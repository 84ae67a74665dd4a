"""Small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpoint_root


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    The copy survives lost executors. Spark removes it once nothing refers to it when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id`` and ``text`` (null as empty) of a table, without its other columns."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))


def kind_of(df: DataFrame, column: str) -> str:
    """A column's type as schema text."""
    return df.schema[column].dataType.simpleString()
