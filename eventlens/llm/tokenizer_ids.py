"""Ids of whole texts under a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from eventlens.llm import segments


class TokenizerIds:
    """Encodes texts as the library does with ``add_special_tokens=False``.

    For a byte-level tokenizer that leaves white space before a word with the word, only the
    distinct segments of a batch go to the library; others encode every text whole.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(spec)
        cut = rules.get("pre_tokenizer") or {}
        added = rules.get("added_tokens") or []
        self.by_segment = (
            rules["model"]["type"] == "BPE"
            and not rules["model"].get("dropout")
            and rules.get("normalizer") is None
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].split() != [t["content"]] for t in added)
        )
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)  # the byte-level alphabet has one character a byte
        for token in added:
            self.sizes[token["id"]] = len(token["content"].encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and each text's first position in them (one more at the end)."""
        if not self.by_segment:
            lists = [np.array(ids, np.uint32) for ids in self._ids([t or "" for t in texts.to_pylist()])]
            return np.concatenate([np.zeros(0, np.uint32), *lists]), np.cumsum([0, *map(len, lists)])
        found = segments.split(texts)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in self._ids(found.chunks))])
        return segments.spread(ids, self.sizes[ids], found)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
