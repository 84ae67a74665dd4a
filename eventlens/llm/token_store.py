"""A binary store of token ids with constant-time access by document key.

Documents are range-partitioned by key, and each partition becomes one shard of two files:

* ``<shard>.ids``: the ids of its documents in ascending key order, little-endian unsigned
  16-bit integers if the vocabulary allows it, 32-bit ones otherwise, and nothing else;
* ``<shard>.index``: an Arrow file with where each document starts and its key, and a minimal
  perfect hash from keys to documents with a 32-bit fingerprint per key.

Shard files get a new name in every task attempt. Only those named in the manifest, one row
per shard, belong to the store, so lost executors and repeated attempts leave no doubt.

Keys are integers. Documents that share a key stay next to each other and are returned
together; documents without a key come first and are reached by scans only. A null text
counts as empty. An empty table makes a store without documents.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import segments
from eventlens.llm.frames import materialise
from eventlens.llm.tokenizer_ids import TokenizerIds

LOAD = 2.0
"""Hash places per key in each level of the perfect hash; more make lookups faster."""


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Maps n distinct keys to 0..n-1 without storing them.

    Each level hashes the keys left over from the one before. Keys alone in their place set
    its bit and stay; the others go on. A key's number is the count of set bits before it.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        ends = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.before = [np.cumsum(level, dtype=np.int64) - level + end for level, end in zip(levels, ends)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = int(LOAD * len(keys)) + 1
            places = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1 or any number for keys that were not built in."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for seed, (level, before) in enumerate(zip(self.levels, self.before)):
            places = (mix(keys[left], seed) % np.uint64(len(level))).astype(np.int64)
            here = level[places]
            out[left[here]] = before[places[here]]
            left = left[~here]
        return out


class Shard:
    """One shard, opened for reading."""

    def __init__(self, path: str) -> None:
        self.files, self.path = fs.FileSystem.from_uri(path)
        with self.files.open_input_file(f"{self.path}.index") as file:
            tables = {}
            while file.tell() < file.size():
                reader = pa.ipc.open_stream(file)
                tables[reader.schema.metadata[b"part"].decode()] = reader.read_all()
        self.keys = tables["documents"]["key"].combine_chunks()
        starts = tables["documents"]["start"].to_numpy()
        self.starts = np.append(starts, int(tables["documents"].schema.metadata[b"n_ids"]))
        self.dtype = np.dtype(tables["documents"].schema.metadata[b"dtype"].decode())
        level = tables["hash"]["level"].to_numpy()
        bits = tables["hash"]["bit"].to_numpy(zero_copy_only=False)
        self.hash = PerfectHash([bits[level == i] for i in range(level[-1] + 1)] if len(level) else [])
        self.fingerprint, self.first, self.copies = (tables["slots"][c].to_numpy() for c in ("fingerprint", "first", "copies"))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents for each key; no documents if it is absent."""
        slots = self.hash(keys)
        here = slots >= 0
        here[here] = self.fingerprint[slots[here]] == fingerprints(keys[here])
        first, copies = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[here], copies[here] = self.first[slots[here]], self.copies[slots[here]]
        return first, copies

    def read(self, first: int, stop: int) -> np.ndarray:
        """Ids of the documents ``first`` to ``stop`` (exclusive), one after another."""
        size, a, b = self.dtype.itemsize, int(self.starts[first]), int(self.starts[stop])
        with self.files.open_input_file(f"{self.path}.ids") as file:
            file.seek(a * size)
            return np.frombuffer(file.read((b - a) * size), self.dtype).astype("<u4")

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of every document with this key."""
        (first,), (copies,) = self.find(np.array([key], np.int64))
        return [self.read(i, i + 1) for i in range(first, first + copies)]


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix(keys, 2**20).astype(np.uint32)


def write_index(files: fs.FileSystem, path: str, keys: pa.Array, lengths: np.ndarray, dtype: str) -> None:
    """Write a shard's index for documents in key order."""
    starts = np.concatenate(([0], np.cumsum(lengths)))
    known = keys.is_valid().to_numpy(zero_copy_only=False)
    distinct, first, copies = np.unique(keys.drop_null().to_numpy(), return_index=True, return_counts=True)
    perfect = PerfectHash.build(distinct)
    order = np.argsort(perfect(distinct))
    parts = {
        "documents": {"key": keys, "start": starts[:-1]},
        "hash": {
            "level": np.repeat(np.arange(len(perfect.levels)), [len(x) for x in perfect.levels]),
            "bit": np.concatenate([np.zeros(0, bool), *perfect.levels]),
        },
        "slots": {
            "fingerprint": fingerprints(distinct)[order],
            "first": (first + int((~known).sum()))[order],
            "copies": copies[order],
        },
    }
    with files.open_output_stream(path) as file:
        for name, columns in parts.items():
            table = pa.table(columns).replace_schema_metadata({"part": name, "n_ids": str(starts[-1]), "dtype": dtype})
            with pa.ipc.new_stream(file, table.schema) as writer:
                writer.write_table(table)


class TokenStore(NamedTuple):
    """A written store. ``shards`` is its manifest in key order, one row per shard."""

    spark: SparkSession
    shards: list[dict]

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of every document with this key, through the perfect hashes of its shards."""
        near = [s for s in self.shards if s["first_key"] is not None and s["first_key"] <= key <= s["last_key"]]
        return [ids for s in near for ids in Shard(s["path"]).get(key)]

    def scan(self) -> DataFrame:
        """Read all shards back, each document through the index.

        Returns one row per document: ``key``, ``start`` (ids of all documents before it),
        ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
        """
        shards, before = self.shards, np.cumsum([0, *(s["n_ids"] for s in self.shards)])

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for i in (i for batch in batches for i in batch.column(0).to_pylist()):
                shard = Shard(shards[i]["path"])
                keys = shard.keys.fill_null(0).to_numpy()
                first, copies = shard.find(keys)
                nth = np.arange(len(keys))
                known = shard.keys.is_valid().to_numpy(zero_copy_only=False)
                if not ((first <= nth) & (nth < first + copies))[known].all():
                    raise ValueError(f"the index of {shards[i]['path']} does not match its documents")
                row = 0
                while row < len(keys):
                    stop = max(row + 1, int(np.searchsorted(shard.starts, shard.starts[row] + segments.SLICE_BYTES // 4, "right")) - 1)
                    ids, starts = shard.read(row, stop), shard.starts[row : stop + 1]
                    cuts = starts - starts[0]
                    yield pa.RecordBatch.from_arrays(
                        [
                            shard.keys[row:stop],
                            pa.array(starts[:-1] + before[i]),
                            pa.array(np.diff(starts)),
                            pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                        ],
                        ["key", "start", "n_tokens", "ids_crc32"],
                    )
                    row = stop

        numbers = self.spark.range(0, len(shards), 1, max(1, len(shards)))
        return numbers.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def write_store(
    df: DataFrame,
    tokenizer_path: str,
    folder: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int | None = None,
) -> TokenStore:
    """Encode every text, add ``end_id`` after it, and write all ids under ``folder``.

    ``folder`` is a path or URI that all executors reach. ``shards`` is their number, by
    default the session's shuffle partitions. The driver gets one manifest row per shard.
    """
    spark = df.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TokenizerIds(spec.value)
        dtype = "<u2" if max(len(tokenizer.sizes), end_id + 1) <= 1 << 16 else "<u4"
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = uuid.uuid4().hex
        keys, lengths = [pa.array([], pa.int64())], [np.zeros(0, np.int64)]
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for whole in batches:
                for batch in segments.slices(whole, "text"):
                    ids, starts = tokenizer.encode(batch.column("text"))
                    out.write(np.insert(ids, starts[1:], end_id).astype(dtype))
                    keys.append(batch.column("key"))
                    lengths.append(np.diff(starts) + 1)
        key, length = pa.concat_arrays(keys), np.concatenate(lengths)
        if not len(key):
            return
        write_index(files, f"{root}/{name}.index", key, length, dtype)
        some = key.drop_null()
        ends = (some[0].as_py(), some[-1].as_py()) if len(some) else (None, None)
        yield pa.RecordBatch.from_pylist(
            [{"path": f"{folder}/{name}", "first_key": ends[0], "last_key": ends[1], "n_documents": len(key), "n_ids": int(length.sum())}],
            pa.schema([("path", pa.string()), *((c, pa.int64()) for c in ("first_key", "last_key", "n_documents", "n_ids"))]),
        )

    rows = df.select(
        F.col(id_col).cast("long").alias("key"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    # The row number splits a key with very many documents over several shards.
    ordered = rows.repartitionByRange(count, "key", "row").sortWithinPartitions("key", "row").select("key", "text")
    manifest = materialise(
        ordered.mapInArrow(write, "path string, first_key long, last_key long, n_documents long, n_ids long").withColumn(
            "place", F.spark_partition_id()
        )
    )
    return TokenStore(spark, [row.asDict() for row in manifest.orderBy("place").collect()])
