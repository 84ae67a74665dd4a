"""Encoding, counting, storing and packing tokens, against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from eventlens.llm import bpe_codec, packing, token_counts, token_store
from eventlens.session import scratch_path
from tests.llm.helpers import ODD_TEXTS, corpus, repeated, sentence, tokenizer

TEXTS = [*ODD_TEXTS, *(sentence(i, 5 + 40 * i) for i in range(30))]


def library_ids(text: str | None) -> list[int]:
    spec = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    return spec.encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encode_and_decode(spark):
    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path) as file:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in file if line.strip())}
    library = tiktoken.Encoding("test", pat_str=bpe_codec.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe_codec.encode_digests(repeated(corpus(spark, TEXTS)), path).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts.count_tokens(corpus(spark, [*TEXTS, "a▁ ▁b  ▁", "▁"]), path).collect():
        text = [*TEXTS, "a▁ ▁b  ▁", "▁"][row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))


def test_store_round_trip(spark):
    texts = [*TEXTS, "last"]
    df = corpus(spark, texts).unionByName(corpus(spark, texts[:7]).selectExpr("null as doc_id", "text", "id", "row", "key"))
    store = token_store.write_store(df, tokenizer("byte_bpe_50k.json"), scratch_path(spark, "store"), end_id=2, shards=4)
    rows = store.scan().orderBy("start").collect()
    assert [r.key for r in rows] == [None] * 7 + list(range(len(texts)))
    position = 0
    for row in rows:
        assert row.start == position
        position += row.n_tokens
        if row.key is not None:
            assert row.ids_crc32 == crc([*library_ids(texts[row.key]), 2])
    assert [x.tolist() for x in store.get(12)] == [[*library_ids(texts[12]), 2]]
    assert store.get(10_000) == []


def test_store_returns_all_documents_of_a_key(spark):
    store = token_store.write_store(
        repeated(corpus(spark, TEXTS)), tokenizer("byte_bpe_50k.json"), scratch_path(spark, "store"), end_id=2, shards=3
    )
    assert [x.tolist() for x in store.get(20)] == [[*library_ids(TEXTS[20]), 2]] * 2


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    assert sorted(token_store.PerfectHash.build(keys)(keys)) == list(range(len(keys)))


@pytest.mark.parametrize("group_pieces", [7, 10_000])
def test_packing(spark, group_pieces):
    rows = packing.pack(corpus(spark, TEXTS), tokenizer("byte_bpe_50k.json"), capacity=256, group_pieces=group_pieces).toPandas()
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = [*library_ids(TEXTS[doc]), 0]
        assert list(pieces["length"][1:]) == [256] * (len(pieces) - 1)
        assert pieces["length"].sum() == len(ids)
        for p in pieces.itertuples():
            assert p.ids_crc32 == crc(ids[p.start : p.start + p.length])
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 256


def test_packing_wastes_little():
    """Lengths spread as documents' are: many short ones and a long tail."""
    lengths = np.clip(np.random.default_rng(3).lognormal(5.8, 1.2, 8000).astype(int), 1, 2048)
    sequence, _ = packing.place(lengths, 2048)
    assert len(np.unique(sequence)) <= 1.02 * lengths.sum() / 2048


def test_empty_tables(spark):
    empty = corpus(spark, ["x"]).limit(0)
    spec = tokenizer("byte_bpe_50k.json")
    assert bpe_codec.encode_digests(empty, tokenizer("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer("piece_bpe_32k.model")).count() == 0
    assert packing.pack(empty, spec).count() == 0
    assert token_store.write_store(empty, spec, scratch_path(spark, "store"), end_id=2).scan().count() == 0
