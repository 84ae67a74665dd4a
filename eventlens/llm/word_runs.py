"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of consecutive words with a smallest period (words that far apart are equal)
that holds at least four periods and six words, and that no neighbouring word continues. Words are
runs without ASCII white space.

The suffix automaton of a word sequence has a state for every set of its parts that end at the
same places. Suffix links lead from a state to those of shorter endings, so the path from a prefix
to the root holds all its endings. The path is recoloured with the prefix's end whenever a word is
appended, as a link-cut tree does on access: the links between equally coloured states form
segments, each a splay tree, and only segments that change are touched. The colour found there is
the last place where the ending occurred before. If it lies no farther back than the ending is
long, the ending starts a square, and how much longer it is tells how far the run reaches back.

Every word of a run beyond its first period belongs to three words that occurred before, at most a
period back. Passages without such words are passed over, as they hold no run.

Null and empty texts have no words and no runs. Repeated rows are treated alike, and an empty table
stays empty. A task holds about 500 bytes for each word of the longest passage that may hold a run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.frames import id_and_text, kind_of
from eventlens.llm.segments import slices

LEAST_WORDS = 6
LEAST_PERIODS = 4


class SuffixAutomaton:
    """States of a sequence: the longest ending of each, its suffix link, and the prefixes' states.

    State 0 stands for none and state 1 is the root.
    """

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, self.prefixes = [0, 0], [0, 0], []
        after: list[dict[int, int]] = [{}, {}]
        last = 1
        for word in words:
            state = self._new(after, self.length[last] + 1, {})
            shorter = last
            while shorter and word not in after[shorter]:
                after[shorter][word] = state
                shorter = self.link[shorter]
            self.link[state] = self._ending(after, shorter, word) if shorter else 1
            self.prefixes.append(state)
            last = state

    def _new(self, after: list[dict[int, int]], length: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(0)
        after.append(moves)
        return len(self.length) - 1

    def _ending(self, after: list[dict[int, int]], shorter: int, word: int) -> int:
        """The state whose longest ending is that of ``shorter`` and ``word``, split off if need be."""
        found = after[shorter][word]
        if self.length[found] == self.length[shorter] + 1:
            return found
        split = self._new(after, self.length[shorter] + 1, after[found].copy())
        self.link[split], self.link[found] = self.link[found], split
        while shorter and after[shorter].get(word) == found:
            after[shorter][word] = split
            shorter = self.link[shorter]
        return split


class LastPlaces:
    """Colours the paths of a tree; ``recolour`` reports the colours it replaces.

    Equally coloured stretches of a path are splay trees ordered by depth. ``up`` leads from a
    node to its parent in its splay tree, or from a splay tree's root to the path above it.
    """

    def __init__(self, parents: list[int]) -> None:
        self.up = parents.copy()
        self.above, self.below, self.colour = ([0] * len(parents) for _ in range(3))

    def _to_top(self, node: int) -> None:
        """Make a node the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while True:
            parent = up[node]
            if not parent or above[parent] != node and below[parent] != node:
                return
            grand = up[parent]
            inner = grand and (above[grand] == parent or below[grand] == parent)
            if inner and (above[grand] == parent) == (above[parent] == node):
                self._rotate(parent)
            elif inner:
                self._rotate(node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        up, above, below = self.up, self.above, self.below
        parent = up[node]
        grand = up[parent]
        if above[parent] == node:
            moved = above[parent] = below[node]
            below[node] = parent
        else:
            moved = below[parent] = above[node]
            above[node] = parent
        if moved:
            up[moved] = parent
        up[parent], up[node] = node, grand
        if above[grand] == parent:
            above[grand] = node
        elif below[grand] == parent:
            below[grand] = node
        else:
            self.colour[node] = self.colour[parent]

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from a node to the root one colour; yield each old colour's deepest node."""
        deeper = 0
        while node:
            self._to_top(node)
            old = self.colour[node]
            if old:
                yield node, old
            if self.below[node]:
                self.colour[self.below[node]] = old
            self.below[node] = deeper
            deeper, node = node, self.up[node]
        self.colour[deeper] = colour


def periodic_stretches(words: list[int]) -> dict[tuple[int, int], int]:
    """The end of every run, by its start and period."""
    automaton = SuffixAutomaton(words)
    places, length = LastPlaces(automaton.link), automaton.length
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.prefixes, 1):
        for ending, before in places.recolour(state, end):
            period, reach = end - before, length[ending] + end - before
            if reach >= LEAST_PERIODS * period and reach >= LEAST_WORDS:
                ends[end - reach, period] = end
    return ends


def may_hold_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Passages that may hold runs, each as its start, its end, and where its repeats begin.

    A run of period ``q`` has at least ``3 * q - 2`` places in a row where three words start that
    started at most ``q`` before, too.
    """
    if len(words) < LEAST_WORDS:
        return
    size = int(words.max()) + 1
    pairs = words[:-1] * size + words[1:]
    if size > 2**20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    threes = pairs[:-1] * size + words[2:]
    order = threes.argsort(kind="stable")
    again = np.flatnonzero(threes[order[1:]] == threes[order[:-1]])
    places, back = order[again + 1], order[again + 1] - order[again]
    by_place = places.argsort()
    places, back = places[by_place], back[by_place]
    while len(places):
        starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        counts = np.diff(starts, append=len(places))
        longest = np.where(counts >= LEAST_WORDS - LEAST_PERIODS + 1, (counts + 2) // 3, 0)
        kept = back <= np.repeat(longest, counts)
        if kept.all():
            for first, n, period in zip(places[starts].tolist(), counts.tolist(), longest.tolist()):
                yield max(0, first - period), first + n + 2, first
            return
        places, back = places[kept], back[kept]


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, in this order."""
    found = []
    for start, end, repeats in may_hold_runs(words):
        for (first, period), last in periodic_stretches(words[start:end].tolist()).items():
            if start + first + period >= repeats:  # the others belong to the passage before
                found.append((start + first, last - first, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            runs, left = [], []
            for text in part.column("text").to_pylist():
                words = text.encode().split()  # at ASCII white space alone
                number = defaultdict(count().__next__)
                found = runs_of(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                for start, length, period in reversed(found):
                    words[start + period : start + length] = [None] * (length - period)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                left.append(b" ".join(w for w in words if w is not None) if found else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(runs, pa.list_(RUN)), pa.array(left, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"]
            )


def find_runs(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text and cut each down to its first period.

    Returns one row per input row: the id column, ``runs`` (``start``, ``length`` and ``period`` in
    words, by start and period) and ``collapsed``, the words that are in no run or in the first
    period of every run around them, joined by single spaces.
    """
    rows = id_and_text(df, id_col, text_col)
    schema = f"id {kind_of(rows, 'id')}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(_find, schema).withColumnRenamed("id", id_col)
