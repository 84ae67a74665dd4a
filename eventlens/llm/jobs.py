"""Corpus jobs: each applies one operator to a whole table of the corpus.

Every job is ``job(spark, root)``, with ``root`` a folder of ``<table>.parquet``. Jobs that
need a tokenizer read it from the folder in the environment variable ``TOKENIZER_DIR``, or
from ``tokenizers``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe_codec, centroids, embedding_links, main_text, packing, personal_data, quality, repeats, simhash, token_counts, token_store
from eventlens.session import scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    return bpe_codec.encode_digests(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 ids."""
    return packing.pack(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def stored_documents(spark: SparkSession, root: str, tokenizers: str | None = None, out: str | None = None) -> DataFrame:
    """Write all documents' ids to a binary token store and read every document back.

    ``out`` is the store's folder, by default a new one in the session's shared folder.
    """
    store = token_store.write_store(
        table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), out or scratch_path(spark, "token-store"), end_id=2
    )
    return store.scan().withColumnRenamed("key", "doc_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by fingerprints of four-word shingles at most four bits apart."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document and whether it is fit for training."""
    return quality.judge(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    left = repeats.remove_repeats(table(spark, root, "documents"), width=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label linked at a cosine of 0.93; one of each component is kept."""
    found = embedding_links.link_embeddings(table(spark, root, "embeddings"), least_cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of 64 components in 16 clusters, with their distances and a digest of the centroid."""
    found = centroids.cluster_vectors(table(spark, root, "embeddings"), clusters=16, rounds=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return main_text.extract_main_text(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("regular", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("regular")), 256).alias("base_sha256"), listed(F.concat("regular", "added")).alias("spans")
    )
