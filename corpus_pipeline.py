"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of the tables) and returns
the documents for the next one, with the same columns; the last returns packed pieces. ``run``
applies them to the table ``documents`` and stores each stage's result, so that a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import packing, personal_data, quality, repeats, simhash
from eventlens.llm.jobs import table, tokenizer_file
from eventlens.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once, and drop documents that were nothing else."""
    cut = repeats.remove_repeats(docs, width=200, keep=tuple(docs.columns), as_text=True)
    return _with_text(cut.where(F.col("kept") != ""), docs.columns, F.col("kept"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(personal_data.mask(docs), docs.columns, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 2048 ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


def _with_text(df: DataFrame, columns: list[str], text: Column) -> DataFrame:
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return df.select(*(new.get(c, F.col(c)).alias(c) for c in columns))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, root)
