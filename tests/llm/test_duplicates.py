"""Near duplicates and repeated passages, against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from eventlens.llm import embedding_links, repeats, simhash
from eventlens.llm.components import components
from tests.llm.helpers import ODD_TEXTS, corpus, repeated, sentence


def closure(n: int, linked) -> list[int]:
    """Smallest index reachable from each one, by checking every pair."""
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def plain_fingerprint(text: str | None, shingle: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    found = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def near_copies(seed: int, n: int) -> list[str]:
    pick, words = random.Random(seed), sentence(seed, 300).split(" ")
    copies = []
    for _ in range(n):
        words = list(words)
        words[pick.randrange(len(words))] = "changed"
        copies.append(" ".join(words))
    return copies


def test_simhash_groups(spark):
    texts = [*ODD_TEXTS, *near_copies(1, 25), *near_copies(2, 15), *(sentence(i, 60) for i in range(20))]
    prints = [plain_fingerprint(t) for t in texts]
    expected = closure(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    rows = simhash.near_duplicates(repeated(corpus(spark, texts))).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.fingerprint % 2**64 == prints[row.doc_id]
        assert row.component_id == expected[row.doc_id]
    kept = simhash.keep_one(repeated(corpus(spark, texts)))
    assert kept.columns == ["doc_id", "text", "id", "row", "key"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_segment_plans_find_every_close_pair(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(40)]
    values = {b ^ sum(1 << i for i in pick.sample(range(64), k)) for b in base for k in range(7)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    expected = {(a, b) for a in signed for b in signed if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= 4}
    for count in (10, 10**6, 10**10):
        found = simhash.close_pairs(df, count, 4).collect()
        assert {(min(r), max(r)) for r in found} == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(300)] + [(5000, 5000)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row.root, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(201)), list(range(1000, 1300))]


def test_components_take_few_jobs(spark):
    """A graph that fits in a task's share is solved at once; spread over tasks it gives the same groups."""
    pick = random.Random(7)
    links = [(a, max(0, a - pick.randrange(1, 40))) for a in range(1, 600) if a % 100]
    df = spark.createDataFrame(links, "a long, b long")
    expected = closure(600, lambda i, j: (i, j) in links)
    for coalesce in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        spark.sparkContext.setJobGroup(f"components-{coalesce}", "")
        try:
            rows = components(df).collect()
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        least = {}
        for row in rows:
            least[row.root] = min(least.get(row.root, row.node), row.node)
        assert {row.node: least[row.root] for row in rows} == {i: expected[i] for link in links for i in link}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("components-true")) < 20


def test_repeated_passages(spark):
    pick = random.Random(3)
    passages = [sentence(i, n) for i, n in enumerate((25, 30, 45, 60, 150, 300))]
    texts = [*ODD_TEXTS, "b" * 250, passages[4]]
    for i in range(80):
        parts = [pick.choice((pick.choice(passages)[pick.randrange(150) :], sentence(100 + 10 * i + k, pick.randrange(1, 50)))) for k in range(4)]
        texts.append(" ".join(parts))
    data, width = [(t or "").encode() for t in texts], 200
    count: dict[bytes, int] = {}
    for t in data:
        for p in range(len(t) - width + 1):
            count[t[p : p + width]] = count.get(t[p : p + width], 0) + 1
    rows = repeats.remove_repeats(corpus(spark, texts), width=width, keep=("row",)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = data[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - width + 1):
            gone[p : p + width] |= count[text[p : p + width]] > 1
        spans = int((np.diff(gone[:-1].astype(int), prepend=0) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(gone.sum()), spans)
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone) if not g)


def test_long_texts_are_cut_without_losing_strings(spark, monkeypatch):
    texts = [sentence(1, 900), sentence(2, 300) + sentence(1, 900)[2000:4000]]
    whole = repeats.remove_repeats(corpus(spark, texts)).orderBy("doc_id").collect()
    monkeypatch.setattr(repeats, "CHUNK", 700)
    assert repeats.remove_repeats(corpus(spark, texts)).orderBy("doc_id").collect() == whole


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.02, 0.2, 0.35])).tolist() for i in range(240)]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [1.0] * 8, vectors[0], vectors[0]]
    labels = [i % 2 if i % 17 else None for i in range(len(vectors))]
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row string").repartition(3)

    def usable(i: int) -> bool:
        v = vectors[i]
        return bool(v) and labels[i] is not None and None not in v and bool(np.isfinite(v).all()) and any(v)

    def linked(i: int, j: int) -> bool:
        if i == j or not (usable(i) and usable(j)) or labels[i] != labels[j] or len(vectors[i]) != len(vectors[j]):
            return False
        a, b = np.array(vectors[i]), np.array(vectors[j])
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93

    expected = closure(len(vectors), linked)
    for block_rows in (2048, 20):
        for row in embedding_links.link_embeddings(df, block_rows=block_rows).collect():
            assert row.n_links == sum(linked(row.vec_id, j) for j in range(len(vectors)))
            assert row.component_id == expected[row.vec_id]


def test_vectors_that_differ_by_almost_nothing(spark):
    rng = np.random.default_rng(4)
    vectors = []
    for apart in (1e-12, 1e-9, 1e-8, 3e-8, 1e-7):
        base = rng.normal(size=64)
        vectors += [base + rng.normal(size=64) * apart for _ in range(60)]
    least = rng.normal(size=64).astype(np.float32)
    for i in range(60):
        copy = least.copy()
        copy[i] = np.nextafter(copy[i], np.float32(9))
        vectors.append(copy.astype(float))
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = unit @ unit.T >= 0.93
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    for block_rows in (2048, 20):
        for row in embedding_links.link_embeddings(df, block_rows=block_rows).collect():
            assert row.n_links == near[row.vec_id].sum() - 1
            assert row.component_id == row.vec_id // 60 * 60


def test_empty_tables(spark):
    empty = corpus(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_links.link_embeddings(vectors).count() == 0
