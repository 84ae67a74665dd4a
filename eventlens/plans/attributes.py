"""Jobs over the ``person_attributes`` feed of weights and ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import read_table


def describe_weight(name: Column, value: Column) -> Column:
    return F.concat(name, F.lit(" weighs "), value.cast("string"), F.lit(" kg"))


def describe_age(name: Column, value: Column) -> Column:
    return F.concat(name, F.lit(" is "), value.cast("string"), F.lit(" years old"))


def attribute_co_map(spark: SparkSession, root: str) -> DataFrame:
    """Weights and ages mapped, each with its own text, to one stream of described rows.

    Rows are never paired: n weights and m ages give n + m rows, repeats kept. Both feeds
    are slices of one table, so the two mappings are one ``CASE`` over one scan — the
    same rows as ``transforms.co_map`` of the two filtered feeds.
    """
    rows = read_table(spark, root, "person_attributes").where(F.col("kind").isin("weight", "age"))
    name, value = F.col("name"), F.col("value")
    text = F.when(F.col("kind") == "weight", describe_weight(name, value)).otherwise(describe_age(name, value))
    return rows.select("name", "kind", "value", text.alias("text"))


# Jobs of this module that take (spark, root).
JOBS = (
    "attribute_co_map",
)
