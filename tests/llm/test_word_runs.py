"""Periodic runs of words, against a check of every stretch."""

from __future__ import annotations

import random
import re

import numpy as np

from eventlens.llm import word_runs
from tests.llm.helpers import ODD_TEXTS, corpus, repeated, sentence


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(seed: int) -> list[int]:
    pick = random.Random(seed)
    words: list[int] = []
    while len(words) < 120:
        part = [pick.randrange(pick.choice((2, 4, 50))) for _ in range(pick.randrange(1, 9))]
        words += part * pick.choice((1, 1, 3, 4, 5, 9)) + part[: pick.randrange(len(part) + 1)]
    return words


def test_runs_equal_a_check_of_every_stretch():
    assert plain_runs([1, 2] * 4 + [1]) == [(0, 9, 2)] and plain_runs([7] * 6) == [(0, 6, 1)] and not plain_runs([7] * 5)
    for seed in range(400):
        words = looping(seed)
        assert word_runs.runs_of(np.array(words)) == plain_runs(words)
        whole = sorted((s, e - s, p) for (s, p), e in word_runs.periodic_stretches(words).items())
        assert whole == plain_runs(words)


def test_long_runs_take_little_time():
    part = list(range(3000))
    for words in ([1] * 50_000, [1, 2] * 25_000, part * 10):
        period = len(set(words))
        assert word_runs.runs_of(np.array(words)) == [(0, len(words), period)]


def test_runs_of_texts(spark):
    loop = "go  on\tand " * 5 + "go stop"
    texts = [*ODD_TEXTS, *(sentence(i, 50) for i in range(5)), loop, "x " * 9 + "y " * 9, " ".join(map(str, looping(3)))]
    rows = word_runs.find_runs(repeated(corpus(spark, texts))).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert next(r.collapsed for r in rows if texts[r.doc_id] == loop) == "go on and stop"
    assert word_runs.find_runs(corpus(spark, ["x"]).limit(0)).count() == 0
