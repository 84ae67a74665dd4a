"""Byte-level byte-pair encoding and decoding with a table of merge ranks.

``encode`` gives the ids of whole texts, ``decode`` their bytes. The texts of an Arrow batch
are cut by the tokenizer's split pattern. The distinct pieces are grouped by length into
padded matrices, one row a piece. In every round each row merges its leftmost pair of lowest
rank, found through a hash table of pairs; rows without a pair left leave the matrix.

Null and empty texts have no ids. Repeated texts and extra columns need no special care: a
text's ids depend on nothing else.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventlens.llm import segments
from eventlens.llm.frames import id_and_text, kind_of

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = np.int32(2**31 - 1)
HASH = np.uint64(0x9E3779B97F4A7C15)
WIDE = 256
"""Pieces of more bytes than this are merged one by one."""


class PairTable:
    """Rank and id of every mergeable pair of ids, in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        ]
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << bits, NO_PAIR, np.int32)
        keys = np.array([p[0] for p in pairs], np.uint64)
        values = np.array([p[1] for p in pairs], np.int32)
        slots = (keys * HASH >> self.shift).astype(np.int64)
        while len(keys):
            free = self.keys[slots] == 2**64 - 1
            _, first = np.unique(slots, return_index=True)
            won = np.zeros(len(keys), bool)
            won[first] = True
            won &= free
            self.keys[slots[won]], self.ranks[slots[won]] = keys[won], values[won]
            keys, values, slots = keys[~won], values[~won], (slots[~won] + 1) & self.mask

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, which is also the merged id; ``NO_PAIR`` where none exists."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = (keys * HASH >> self.shift).astype(np.int64)
        out = np.full(keys.shape, NO_PAIR, np.int32)
        open_ = np.arange(keys.size)
        flat, slots, result = keys.ravel(), slots.ravel(), out.ravel()
        while len(open_):
            there = self.keys[slots]
            hit = there == flat[open_]
            result[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (there != 2**64 - 1)
            open_, slots = open_[on], (slots[on] + 1) & self.mask
        return result.reshape(keys.shape)


class Codec:
    """Encoder and decoder for one rank file (lines of a base64 token and its rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in rank_file.splitlines() if x)}
        self.pattern = regex.compile(pattern)
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and each text's first position in them (one more at the end)."""
        found = segments.split(texts)
        pieces = pa.array([m for chunk in found.chunks for m in self.pattern.findall(chunk)], pa.string()).dictionary_encode()
        ids, starts = self.merge(*segments.text_bytes(pieces.dictionary))
        index = pieces.indices.to_numpy()
        if len(index):
            ids = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)).take(pa.array(index)).flatten().to_numpy()
        return segments.spread(ids, self.sizes[ids], found)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' bytes in one array, and each text's start in it."""
        data, offsets = segments.text_bytes(self.tokens.take(pa.array(ids)))
        return data, offsets[starts]

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces given as bytes and offsets, and each piece's first position in them."""
        sizes = np.diff(offsets)
        counts = np.zeros(len(sizes), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for size in np.unique(sizes[sizes <= WIDE]):
            rows = np.flatnonzero(sizes == size)
            matrix = self.byte_ids[data[offsets[rows, None] + np.arange(size)]]
            done += self._merge_rows(rows, matrix)
        for row in np.flatnonzero(sizes > WIDE):
            done.append((np.array([row]), self._merge_wide(self.byte_ids[data[offsets[row] : offsets[row + 1]]])[None]))
        for rows, matrix in done:
            counts[rows] = matrix.shape[1]
        starts = np.concatenate(([0], np.cumsum(counts)))
        ids = np.empty(starts[-1], np.uint32)
        for rows, matrix in done:
            ids[starts[rows, None] + np.arange(matrix.shape[1])] = matrix
        return ids, starts

    def _merge_rows(self, rows: np.ndarray, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge all rows of a matrix round by round; yields the rows that end in each round."""
        ranks = self.pairs.rank(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            width = matrix.shape[1]
            if width == 1:
                yield rows, matrix
                return
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            on = best < NO_PAIR
            if not on.all():
                yield rows[~on], matrix[~on]
                rows, matrix, ranks, at, best = rows[on], matrix[on], ranks[on], at[on], best[on]
            every = np.arange(len(rows))
            matrix[every, at] = best
            keep = np.arange(width) != at[:, None] + 1
            matrix = matrix[keep].reshape(len(rows), width - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), width - 2)
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side < width - 2))
                ranks[has, side[has]] = self.pairs.rank(matrix[has, side[has]], matrix[has, side[has] + 1])

    def _merge_wide(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece.

        Each pass takes the copies of the lowest pair from the left, up to and including the
        first whose merge makes a pair of lower rank. One merge at a time would do the same.
        """
        while len(ids) > 1:
            ranks = self.pairs.rank(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_PAIR:
                break
            at = np.flatnonzero(ranks == best)
            run = np.concatenate(([0], np.flatnonzero(np.diff(at) != 1) + 1))
            within = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[within % 2 == 0]
            merged = np.full(len(at), best, ids.dtype)
            left = np.where(np.isin(at - 2, at), best, ids[np.maximum(at - 1, 0)])
            lower = (self.pairs.rank(left, merged) < best) & (at > 0)
            right = np.minimum(at + 2, len(ids) - 1)
            lower |= (self.pairs.rank(merged, ids[right]) < best) & (at + 2 < len(ids))
            at = at[: int(lower.argmax()) + 1] if lower.any() else at
            ids = ids.copy()
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids


def encode_digests(df: DataFrame, rank_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode it again, and describe both without shipping them.

    Returns one row per input row: the id column, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes). A
    null text counts as empty. An empty table gives an empty result.
    """
    with open(rank_path, "rb") as file:
        rank_file = df.sparkSession.sparkContext.broadcast(file.read())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(rank_file.value)
        for whole in batches:
            for batch in segments.slices(whole, "text"):
                ids, starts = codec.encode(batch.column("text"))
                data, ends = codec.decode(ids, starts)
                sha = lambda x, bounds: [hashlib.sha256(x[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(starts)), pa.array(sha(ids, starts)), pa.array(sha(data, ends))],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    texts = id_and_text(df, id_col, text_col)
    out = texts.mapInArrow(digests, f"id {kind_of(texts, 'id')}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)
