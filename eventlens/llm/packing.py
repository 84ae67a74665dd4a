"""Pack tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into whole sequences and a first, shorter piece.
Only those first pieces and the short documents are left to pack. They are dealt into groups
of bounded size, packed in parallel. Within a group the longest comes first. Each goes to the
open sequence, or a new one, that makes the sum over all gaps of (open sequences with that
gap) squared smallest. That keeps the gaps varied, so later pieces find one they fill.

Null and empty texts are documents of the end id alone. Repeated rows and ids are packed as
often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import segments
from eventlens.llm.frames import id_and_text, kind_of, materialise
from eventlens.llm.tokenizer_ids import TokenizerIds

GROUP_PIECES = 10_000
"""Pieces packed together. More fill the sequences slightly better and take one task longer."""


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, by smallest sum of squared gap counts."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    n_open = np.zeros(capacity + 1, np.int64)
    used: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Change of the sum if an open sequence with gap size, size + 1, ... takes the piece.
        change = 2 * n_open[: capacity + 1 - size] - 2 * n_open[size:] + 2
        change[0] -= 2 * n_open[0] + 1
        change[n_open[size:] == 0] = np.iinfo(np.int64).max
        change[capacity - size] = 2 * n_open[capacity - size] + 1 if size < capacity else 0
        gap = size + int(change.argmin())
        if gap == capacity:
            sequence[i] = len(used)
            used.append(0)
        else:
            sequence[i] = open_at[gap].pop()
            n_open[gap] -= 1
        offset[i] = used[sequence[i]]
        used[sequence[i]] += size
        if gap > size:
            open_at[gap - size].append(int(sequence[i]))
            n_open[gap - size] += 1
    return sequence, offset


def tokenised_pieces(
    df: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of ``capacity``.

    Only a document's first piece may be shorter. Returns ``id``, ``piece`` (from 0),
    ``start`` (ids of the document before the piece), ``length`` and ``ids_crc32``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TokenizerIds(spec.value)
        for whole in batches:
            for batch in segments.slices(whole, "text"):
                ids, starts = tokenizer.encode(batch.column("text"))
                rows: list[tuple[int, int, int, int, int]] = []
                for i, (a, b) in enumerate(zip(starts, starts[1:])):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    first = (len(own) - 1) % capacity + 1
                    bounds = [0, *range(first, len(own) + 1, capacity)]
                    rows += [(i, k, p, q - p, zlib.crc32(own[p:q])) for k, (p, q) in enumerate(zip(bounds, bounds[1:]))]
                of, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(of)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    texts = id_and_text(df, id_col, text_col)
    return texts.mapInArrow(cut, f"id {kind_of(texts, 'id')}, piece int, start long, length long, ids_crc32 long")


def pack(
    df: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as the method finds.

    Returns one row per piece: the id column, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place there, without gaps from 0).
    """
    pieces = materialise(
        tokenised_pieces(df, tokenizer_path, capacity=capacity, end_id=end_id, id_col=id_col, text_col=text_col)
    ).withColumn("row", F.monotonically_increasing_id())
    full = pieces.where(F.col("length") == capacity)
    short = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // group_pieces))

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        rows["sequence_id"], rows["offset"] = sequence * groups + int(key[0]), offset
        return rows.drop(columns=["row", "group"])

    columns = f"id {kind_of(pieces, 'id')}, piece int, start long, length long, ids_crc32 long"
    dealt = short.withColumn("group", F.abs(F.hash("row")) % groups)
    packed = dealt.repartitionByRange(groups, "group").groupBy("group").applyInPandas(
        fill, f"{columns}, sequence_id long, offset long"
    )
    alone = full.select(
        "id", "piece", "start", "length", "ids_crc32", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(alone).withColumnRenamed("id", id_col)
