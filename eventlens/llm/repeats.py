"""Remove passages that occur more than once in a corpus, wherever they start.

A byte goes if a string of ``width`` bytes that covers it also starts anywhere else. Each such
string is a suffix of a text, cut off after ``width`` bytes. Sorting all suffixes that far
would bring equal ones together; this module does so digit by digit, most significant first,
and carries on only what still has company:

1. In every string, the ``ANCHOR``-byte gram of least hash is its first digit. Neighbouring
   strings mostly share their gram, so they travel as one block. Blocks are sorted by gram and
   by content. A block without an equal gram elsewhere is unique and ends here; blocks equal in
   whole are repeated.
2. The rest, at the edges of repeated passages, are sorted by a longer gram around the first.
3. Strings still together are radix-sorted by their bytes, eight at a time. Groups left after
   the last digit are exactly the repeated strings.

Equal texts of at least ``width`` bytes vanish entirely. Null and empty texts stay empty, and an
empty table stays empty. Rows that agree in id and text are repeats like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import segments
from eventlens.llm.frames import materialise

ANCHOR = 64
CHUNK = 1 << 20
PLACE_BITS = np.uint64((1 << 21) - 1)
BYTE_HASHES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)

WHOLE, ALONE, MODEL = 1, 2, 3
"""Kinds of blocks: repeated in whole; perhaps repeated in part; repeated in whole and one that
others may share a part with."""


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from their hashes."""
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    return out ^ out >> np.uint64(29)


def hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, the hash of the string of that size at each place."""
    found: list[np.ndarray | None] = [None] * len(sizes)
    done = [0] * len(sizes)
    power, own = 1, BYTE_HASHES[data]
    while power <= max(sizes):
        for i, size in enumerate(sizes):
            if size & power:
                n = len(data) - done[i] - power + 1
                part = own[done[i] : done[i] + n]
                found[i] = part if found[i] is None else chain(found[i][:n], part)
                done[i] += power
        if 2 * power <= max(sizes):
            own = chain(own[:-power], own[power:])
        power *= 2
    return found


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span, n = 1, len(values) - width + 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


def blocks(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that share their gram: gram hash, content hash, text, first place in the
    text, number of strings, and distance from the first string to the gram."""
    n = len(data) - width + 1
    grams, strings = hashes(data, ANCHOR, width)
    ranked = grams & ~PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    at = (least(ranked, width - ANCHOR + 1) & PLACE_BITS).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    inside = np.arange(n) + width <= starts[text + 1]
    edge = np.ones(n, bool)
    edge[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(edge)
    last = np.append(first[1:], n) - 1
    first, last = first[inside[first]], last[inside[first]]
    shape = (at[first] - first << 16 | last - first).astype(np.uint64)
    content = chain(chain(strings[first], strings[last]), shape)
    return grams[at[first]], content, text[first], first - starts[text[first]], last - first + 1, at[first] - first


def pack_block(place: np.ndarray, count: np.ndarray, gram: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
    return place << 20 | count << 11 | gram << 2 | kind


def unpack_block(code: np.ndarray) -> tuple[np.ndarray, ...]:
    return code >> 20, code >> 11 & 511, code >> 2 & 511, code & 3


def text_chunks(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes and starts of a few texts at a time, the first one's number, and, for a part of a
    long text, where it begins. Parts overlap so that each string lies in exactly one."""
    row = 0
    for few in segments.slices(pa.record_batch([texts], ["text"]), "text", CHUNK):
        data, starts = segments.text_bytes(few.column(0))
        for begin in range(0, max(1, len(data) - width + 1), CHUNK) if few.num_rows == 1 else (0,):
            part = data[begin : begin + CHUNK + width - 1] if few.num_rows == 1 else data
            if len(part) >= width:
                yield part, np.array([0, len(part)]) if few.num_rows == 1 else starts, row, begin
        row += few.num_rows


def _blocks_of(width: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            parts = []
            for data, starts, row, begin in text_chunks(batch.column("text"), width):
                gram, content, text, place, count, to_gram = blocks(data, starts, width)
                parts.append((gram, content, docs[text + row], pack_block(place + begin, count, to_gram, 0)))
            if not parts:
                continue
            gram, content, doc, code = (np.concatenate(p) for p in zip(*parts))
            # Of blocks equal within the batch, one stands for all where grams meet. The others
            # are known to be repeated and travel by document, so no gram draws a crowd.
            order = np.lexsort((content, gram))
            gram, content, doc, code = gram[order], content[order], doc[order], code[order]
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])
            more = np.append(~new[1:], False)
            kind = np.where(new, np.where(more, MODEL, ALONE), WHOLE)
            key = np.where(new, gram, doc.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key.view(np.int64), content.view(np.int64), doc, code | kind)],
                ["gram", "content", "doc", "block"],
            )

    return found


def complete_runs(batches: Iterator[pa.RecordBatch], column: str, least_rows: int = 50_000) -> Iterator[pa.Table]:
    """Rows sorted by ``column`` in tables that never part equal values."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        if rows >= least_rows or rows and held[-1].column(column)[-1].as_py() != keys[0]:
            cut = int(np.searchsorted(keys != held[-1].column(column)[-1].as_py(), True))
            if cut < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
                held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeated blocks from unique ones, for rows sorted by gram and content."""
    for table in complete_runs(batches, "gram"):
        gram, content, doc, block = (table[c].to_numpy() for c in ("gram", "content", "doc", "block"))
        known = block & 3 == WHOLE
        yield pa.RecordBatch.from_arrays([pa.array(doc[known]), pa.array(block[known])], ["doc", "block"])
        gram, content, doc, block = (x[~known] for x in (gram, content, doc, block))
        if not len(gram):
            continue
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new = new_gram | np.append(True, content[1:] != content[:-1])
        run, group = np.cumsum(new) - 1, np.cumsum(new_gram) - 1
        repeated = ((np.bincount(run) > 1) | (np.bincount(run, block & 3 == MODEL) > 0))[run]
        mixed = (np.bincount(group, new) > 1)[group]
        kind = np.where(repeated, np.where(new & mixed, MODEL, WHOLE), np.where(mixed, ALONE, 0))
        on = kind > 0
        yield pa.RecordBatch.from_arrays([pa.array(doc[on]), pa.array(block[on] & ~3 | kind[on])], ["doc", "block"])


def _edges_of(width: int):
    reach = (width - ANCHOR) // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Both halves of each block that others may share a part with, under a longer gram."""
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, packed in zip(*(batch.column(c) for c in ("doc", "text", "blocks"))):
                places, counts, grams, kinds = unpack_block(packed.values.to_numpy())
                data, doc = memoryview(text.as_buffer()), doc.as_py()
                for i in np.flatnonzero(kinds >= ALONE).tolist():
                    place, stop, gram = int(places[i]), int(places[i] + counts[i]), int(places[i] + grams[i])
                    middle = min(max(gram - reach + 1, place), stop)  # strings before it hold `reach` bytes before the gram
                    for a, b, core in ((place, middle, gram - reach), (middle, stop, gram)):
                        if a < b:
                            key = xxhash.xxh64_intdigest(data[core : core + ANCHOR + reach], core != gram)
                            rows.append((key - 2**63, gram - a, doc, a, bytes(data[a : b - 1 + width]), bool(kinds[i] == ALONE)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), EDGE.values())] if rows else [pa.array([], t) for t in EDGE.values()],
                list(EDGE),
            )

    return cut


EDGE = {"core": pa.int64(), "to_gram": pa.int64(), "doc": pa.int64(), "place": pa.int64(), "data": pa.binary(), "open": pa.bool_()}


def repeated_strings(data: np.ndarray, at: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Which strings of ``width`` bytes at the places ``at`` equal another of their group.

    A most-significant-digit radix sort: each pass orders the strings left by their next eight
    bytes within their groups and drops those that end up alone.
    """
    left = np.arange(len(at))
    for depth in [*range(0, width - 8, 8), width - 8]:
        digit = data[at[left, None] + np.arange(depth, depth + 8)].view(np.uint64)[:, 0]
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])) if len(left) else np.zeros(0, bool)
        group = np.cumsum(new) - 1
        company = np.bincount(group)[group] > 1 if len(left) else new
        left, group = left[company], group[company]
    out = np.zeros(len(at), bool)
    out[left] = True
    return out


def _sort_edges(width: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "core", 5_000):
            core = table["core"].to_numpy()
            if not len(core):
                continue
            run = np.cumsum(np.append(True, core[1:] != core[:-1])) - 1
            table = table.filter(pa.array(np.bincount(run)[run] > 1)).combine_chunks()
            if not table.num_rows:
                continue
            core, to_gram, doc, place, is_open = (table[c].to_numpy() for c in ("core", "to_gram", "doc", "place", "open"))
            data, starts = segments.text_bytes(table["data"].chunk(0))
            counts = np.diff(starts) - width + 1
            row = np.repeat(np.arange(len(counts)), counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            run = np.cumsum(np.append(True, core[1:] != core[:-1])) - 1
            group = run[row] * 1024 + to_gram[row] - nth  # equal strings have their gram at one distance
            hit = np.flatnonzero(repeated_strings(data, starts[row] + nth, group, width) & is_open[row])
            new = np.append(True, (np.diff(row[hit]) != 0) | (np.diff(nth[hit]) != 1)) if len(hit) else np.zeros(0, bool)
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(hit)))
            first = hit[first]
            code = pack_block(place[row[first]] + nth[first], count, np.zeros(len(first), np.int64), WHOLE)
            yield pa.RecordBatch.from_arrays([pa.array(doc[row[first]]), pa.array(code)], ["doc", "block"])

    return compare


def removed_runs(packed: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes that the repeated strings cover."""
    places, counts, _, kinds = unpack_block(packed)
    on = (kinds == WHOLE) | (kinds == MODEL)
    order = np.argsort(places[on], kind="stable")
    start, end = places[on][order], (places + counts - 1 + width)[on][order]
    if not len(start):
        return start, end
    end = np.maximum.accumulate(end)
    new = np.append(True, start[1:] > end[:-1])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def _without_repeats(width: int, names: list[str], as_text: bool):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures, kept = [], []
            none = np.zeros(0, np.int64)
            for text, first, more in zip(*(batch.column(c) for c in ("text", "blocks", "edges"))):
                data = text.as_buffer()
                found = [x.values.to_numpy() for x in (first, more) if x.is_valid]
                start, end = removed_runs(np.concatenate([none, *found]), width)
                bounds = zip([0, *end.tolist()], [*start.tolist(), data.size])
                kept.append(b"".join([memoryview(data)[a:b] for a, b in bounds]))
                figures.append((data.size, int((end - start).sum()), len(start)))
            left = pa.array([x.decode("utf-8", "ignore") for x in kept] if as_text else kept, pa.string() if as_text else pa.binary())
            numbers = np.array(figures, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *map(pa.array, numbers), left],
                [*names, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return clean


def remove_repeats(
    df: DataFrame,
    *,
    width: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
    as_text: bool = False,
) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that starts anywhere else too.

    Returns one row per input row: the id column and the columns ``keep``, then ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes left: binary, or a
    string without characters cut in half if ``as_text``).
    ``width`` lies between 128 and 500.

    Documents are told apart by a 64-bit hash of id and text.
    """
    if not 2 * ANCHOR <= width <= 500:
        raise ValueError("width must lie between 128 and 500")
    kept = [id_col, *(c for c in keep if c != id_col)]
    names = [f"column{i}" for i in range(len(kept))]
    text = F.coalesce(text_col, F.lit(""))
    rows = df.select(F.xxhash64(id_col, text).alias("doc"), text.alias("text"), *(F.col(c).alias(n) for c, n in zip(kept, names)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select("doc", "text").mapInArrow(_blocks_of(width), "gram long, content long, doc long, block long")
    sorted_blocks = found.repartition(parts, "gram").sortWithinPartitions("gram", "content")
    candidates = sorted_blocks.mapInArrow(compare_blocks, "doc long, block long")
    listed = materialise(candidates.groupBy("doc").agg(F.collect_set("block").alias("blocks")))

    partly = listed.where(F.exists("blocks", lambda b: b.bitwiseAND(F.lit(3)) >= ALONE))
    shared = rows.join(partly, "doc").mapInArrow(
        _edges_of(width), "core long, to_gram long, doc long, place long, data binary, open boolean"
    )
    edges = shared.repartition(parts, "core").sortWithinPartitions("core").mapInArrow(_sort_edges(width), "doc long, block long")
    more = edges.groupBy("doc").agg(F.collect_set("block").alias("edges"))

    schema = ", ".join(f"{n} {df.schema[c].dataType.simpleString()}" for c, n in zip(kept, names))
    cleaned = rows.join(listed, "doc", "left").join(more, "doc", "left").mapInArrow(
        _without_repeats(width, names, as_text),
        f"{schema}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}",
    )
    return cleaned.select(*(F.col(n).alias(c) for c, n in zip(kept, names)), "n_bytes", "n_removed", "n_spans", "kept")
