"""Token counts of whole texts under a SentencePiece byte-pair model, without the tokens.

A text starts as one symbol per character, kept in a linked list. A heap gives the adjacent
pair whose joined piece ranks best; each merge takes one symbol away. The count is the
initial symbols less the merges, so no ids are made.

No piece of a vocabulary spans certain neighbouring bytes, such as a letter and the space
after it. Texts are cut there and each distinct segment is counted once per batch.

Null and empty texts count zero tokens. Repeated texts and extra columns need no special
care: a text's count depends on nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm import segments
from eventlens.llm.frames import id_and_text, kind_of

SPACE = "▁"
KNOWN_SEGMENTS = 1_000_000


class TokenCounter:
    """Counts tokens as SentencePiece would encode a text, for a model that leaves texts as
    they are but for marking spaces."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if (
            proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE
            or not proto.trainer_spec.byte_fallback
            or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or not (spec.add_dummy_prefix and spec.escape_whitespaces)
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
        ):
            raise ValueError("needs a byte-pair model with byte fallback that does not normalise texts")
        pieces = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        order = {score: i for i, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in pieces.items()}
        self.inside = np.zeros((256, 256), bool)
        for piece in self.ranks:
            for spelled in (piece, piece.replace(SPACE, " "), piece.replace(SPACE * 2, " " + SPACE), piece.replace(SPACE * 2, SPACE + " ")):
                data = np.frombuffer(spelled.encode(), np.uint8)
                self.inside[data[:-1], data[1:]] = True
        self.inside[:, 0x80:0xC0] = True  # never cut within a character
        self.known: dict[str, int] = {}

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        data, starts = segments.text_bytes(texts)
        filled = np.diff(starts) > 0
        data = np.insert(data, starts[:-1][filled], 0x20)  # the model puts a space before a text
        starts = starts + np.concatenate(([0], np.cumsum(filled)))
        if not len(data):
            return np.zeros(len(texts), np.int64)
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.inside[data[:-1], data[1:]]
        cut[starts[:-1][filled]] = True
        cuts = np.flatnonzero(cut)
        found = segments.distinct(data, cuts)
        if len(self.known) > KNOWN_SEGMENTS:
            self.known.clear()
        each = np.fromiter(map(self.recall, found.dictionary.to_pylist()), np.int64, len(found.dictionary))
        total = np.concatenate(([0], np.cumsum(each[found.indices.to_numpy()])))
        return np.diff(total[np.searchsorted(cuts, starts)])

    def recall(self, segment: str) -> int:
        """``count``, kept for short segments, which tend to come again."""
        if (n := self.known.get(segment)) is None:
            n = self.count(segment)
            if len(segment) <= 32:
                self.known[segment] = n
        return n

    def count(self, segment: str) -> int:
        """Number of tokens of a piece of text that starts with its own space mark, if any."""
        rank = self.ranks.get
        symbols: list[str] = list(segment.replace(" ", SPACE))
        n = len(symbols)
        heap = [r * n + i for i, pair in enumerate(map(add, symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            best, i = divmod(heappop(heap), n)
            j = after[i]
            if j >= n or not symbols[i] or rank(joined := symbols[i] + symbols[j]) != best:
                continue  # one of the pair has merged with another meanwhile
            merges += 1
            symbols[i], symbols[j] = joined, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank(joined + symbols[k])) is not None:
                    heappush(heap, r * n + i)
            if (h := before[i]) >= 0 and (r := rank(symbols[h] + joined)) is not None:
                heappush(heap, r * n + h)
        unknown = [s for s in symbols if s and s not in self.ranks]
        return n - merges + sum(len(s.encode()) - 1 for s in unknown)


def count_tokens(df: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text under the SentencePiece model at ``model_path``.

    Returns one row per input row: the id column, ``n_bytes`` (UTF-8) and ``n_tokens``. A null
    text counts as empty. An empty table gives an empty result.
    """
    with open(model_path, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model.value)
        for whole in batches:
            for batch in segments.slices(whole, "text"):
                texts = batch.column("text")
                n_bytes = np.diff(segments.text_offsets(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(n_bytes), pa.array(counter.counts(texts))], ["id", "n_bytes", "n_tokens"]
                )

    texts = id_and_text(df, id_col, text_col)
    return texts.mapInArrow(count, f"id {kind_of(texts, 'id')}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
