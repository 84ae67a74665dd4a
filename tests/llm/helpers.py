"""Small tables with the odd rows that every corpus operator must take."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\t \n",
    "word",
    "a" * 3000,
    "ab " * 900,
    "naïve café 日本語 \U0001f600  x　y",
    "<|endoftext|> <s> </s> it's 1.2.3 \x00 end",
    "  two  spaces   and\ttabs\r\n\r\nlines  ",
]
WORDS = ["the", "of", "river", "é", "house", "dawn.", "12", "Light,", "x" * 9, "and", "stone", "\n", "green"]


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Texts with ids, plus columns whose names clash with the operators' own."""
    rows = [(i, t, "x", i % 2, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row int, key string").repartition(3)


def repeated(df: DataFrame) -> DataFrame:
    """The table with every row twice."""
    return df.unionByName(df)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
