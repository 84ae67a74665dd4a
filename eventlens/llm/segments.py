"""Cut texts into short segments that tokenizers treat independently.

Byte-pair tokenizers never join a visible character to white space that follows it. A text
can therefore be cut before each run of white space, every distinct segment encoded once,
and the results put together again. Natural text repeats its words, so this saves most of
the encoding work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 16 << 20
CHUNK_BYTES = 1 << 16

VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True
VISIBLE[0x80:] = True


class Segments(NamedTuple):
    """The distinct segments of some texts and where they stand."""

    chunks: list[str]
    """The distinct segments, joined where that leaves each of them as it is."""
    ends: np.ndarray
    """End of each distinct segment in the chunks' UTF-8 bytes, taken one after another."""
    index: np.ndarray
    """For each segment in text order, which distinct one it is."""
    text_starts: np.ndarray
    """For each text, its first position in ``index``; one more entry closes the last."""


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Views of ``batch`` whose texts hold at most ``max_bytes``; a longer text stands alone."""
    ends = text_offsets(batch.column(column))[1:]
    row, start = 0, 0 if not len(ends) else int(text_offsets(batch.column(column))[0])
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(ends, start + max_bytes, side="right")))
        yield batch.slice(row, stop - row)
        row, start = stop, int(ends[stop - 1])


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in their data buffer (nulls are empty)."""
    if texts.type not in (pa.string(), pa.binary()):
        raise TypeError(f"expected string or binary, got {texts.type}")
    if not len(texts):
        return np.zeros(1, np.int32)
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and each text's start in it (one more closes the last)."""
    offsets = text_offsets(texts).astype(np.int64)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, spaces: bytes = b" \t\n\v\f\r") -> Segments:
    """Cut before every byte of ``spaces`` that follows a visible character.

    A cut is left out where the character before might be Unicode white space; a longer
    segment is still encoded correctly. Null and empty texts have no segments.
    """
    data, starts = text_bytes(texts)
    if not len(data):
        return Segments([], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64))
    space = np.zeros(256, bool)
    space[list(spaces)] = True
    cut = np.zeros(len(data), bool)
    cut[1:] = space[data[1:]] & VISIBLE[data[:-1]]
    at = np.flatnonzero(cut)
    cut[at[~_visible_end(data, at)]] = False
    cut[starts[:-1][np.diff(starts) > 0]] = True
    cuts = np.flatnonzero(cut)
    found = distinct(data, cuts)
    chunks, ends, order = _join(found.dictionary, space)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Segments(chunks, ends, place[found.indices.to_numpy()], np.searchsorted(cuts, starts))


def distinct(data: np.ndarray, cuts: np.ndarray) -> pa.DictionaryArray:
    """The segments that start at each cut, as a dictionary and indices into it."""
    return _strings(data, np.append(cuts, len(data))).dictionary_encode()


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _visible_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end is surely visible.

    White space beyond ASCII is U+0085, U+00A0, U+1680, U+2000 to U+205F or U+3000: its last
    but one byte is one of those below.
    """
    ok = VISIBLE[data[ends - 1]]
    wide = np.flatnonzero(data[ends - 1] >= 0x80)
    ok[wide] = ~np.isin(data[np.maximum(ends[wide] - 2, 0)], (0xC2, 0x9A, 0x80, 0x81, 0x96))
    return ok


def _join(values: pa.StringArray, space: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Chunks of joined segments, the segments' ends in them, and the order they stand in.

    A segment that starts a text without white space, or ends one with it, stands alone.
    """
    data, offsets = text_bytes(values)
    joined = space[data[offsets[:-1]]] & _visible_end(data, offsets[1:])
    order = np.concatenate((np.flatnonzero(joined), np.flatnonzero(~joined)))
    values = values.take(pa.array(order))
    data, offsets = text_bytes(values)
    n = int(joined.sum())
    cuts = np.unique(np.searchsorted(offsets[: n + 1], np.arange(0, offsets[n], CHUNK_BYTES))) if n else np.zeros(0, np.int64)
    bounds = np.concatenate((offsets[cuts], offsets[n:]))
    return _strings(data, bounds).to_pylist(), offsets[1:], order


def spread(ids: np.ndarray, id_bytes: np.ndarray, found: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the whole texts from those of the chunks.

    ``ids`` are the chunks' ids one after another; ``id_bytes`` says how many bytes of text
    each stands for. Returns all ids in text order, and each text's first position in them
    (one more closes the last).
    """
    if not len(found.index):
        return ids[:0], np.zeros(len(found.text_starts), np.int64)
    first = np.concatenate(([0], np.searchsorted(np.cumsum(id_bytes), found.ends, side="right")))
    ends = np.concatenate(([0], np.cumsum(np.diff(first)[found.index])))
    lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
    return lists.take(pa.array(found.index)).flatten().to_numpy(), ends[found.text_starts]
