"""The corpus jobs' own columns, each against a plain restatement of what it holds."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
import sentencepiece
import xxhash

from eventlens.llm import jobs
from tests.llm.helpers import ODD_TEXTS, corpus, sentence, tokenizer

# The addresses and numbers in these texts are made up for the tests.
PRIVATE = [
    "é mail a.b+c@site.example.org, +1 (555) 010-9999 or 10.0.255.1",
    "4111 1111 1111 1111, not 4111 1111 1111 1112; 1.2.3.256 then 1.2.3.4.5 a@b a@b.c.d@e.f +1 23",
    "x@y.example +44 20 7946 0958 4111-1111-1111-1111 300.1.1.1 @x.y 0.0.0.0",
]
SHARED = sentence(900, 60)
TEXTS = [*ODD_TEXTS, *PRIVATE, *(sentence(i, 30 + 50 * i) for i in range(8)), f"one {SHARED} two", f"{SHARED} three {SHARED}", "word " * 6000]
FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, n: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, n: all(int(part) <= 255 for part in found.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda found, n: 12 <= len(n) <= 19 and luhn(n) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found, n: 9 <= len(n) <= 15),
}


def luhn(number: str) -> int:
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(number)))


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    corpus(spark, TEXTS).drop("key").write.parquet(f"{folder}/documents.parquet")
    return folder


def by_text(df) -> list[tuple]:
    """Rows with their texts, each document once."""
    rows = df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(TEXTS)))
    return [(row, TEXTS[row.doc_id] or "") for row in rows]


def test_personal_data(spark, root):
    for row, text in by_text(jobs.document_personal_data(spark, root)):
        found = []
        for nth, (kind, (form, holds)) in enumerate(FORMS.items()):
            spans = [m.span() for m in re.finditer(form, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]
            assert row[f"n_{kind}"] == len(spans)
            found += [(start, nth, f"{kind}:{start}:{end}") for start, end in spans]
        listed = ",".join(span for *_, span in sorted(found))
        assert row.base_sha256 == sha256(listed)
        assert set(listed.split(",")) <= set(row.spans.split(","))


def test_documents_without_repeats(spark, root):
    data = [(text or "").encode() for text in TEXTS]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for row, text in by_text(jobs.documents_without_repeats(spark, root)):
        whole, gone = text.encode(), bytearray(len(text.encode()))
        for i in range(len(whole) - 199):
            if seen[whole[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(whole, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(whole), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert row.kept_sha256 == sha256(kept)


def test_fingerprints_and_groups(spark, root):
    found = by_text(jobs.near_duplicate_documents(spark, root))
    prints = {}
    for row, text in found:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[row.doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {row.doc_id: row.component_id for row, _ in found} == group


def test_token_limit(spark, root):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    limits = {row.over_limit: row.over_limit == (len(library.encode(text)) > 4096) for row, text in by_text(jobs.document_token_counts(spark, root))}
    assert limits == {True: True, False: True}
