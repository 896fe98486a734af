"""Token ids of documents in shards, each with a minimal perfect hash index.

The store is a Parquet table with one row per shard: the raw ids of consecutive documents
in ascending key order, and an index that maps a key to its document's place in constant
time.  The hash keeps no keys, so a fingerprint stored with each place tells whether a key
is in the shard at all.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.encoding import definition, encoder
from larder.llm.text import byte_texts

SHARDS = ("part int, shard int, first_key bigint, last_key bigint, start bigint, n_tokens bigint, "
          "ids binary, keys array<bigint>, hash_sizes array<bigint>, hash_bits binary, "
          "fingerprints binary, places binary")
_NO_KEY = np.iinfo(np.int64).min  # stands for a null key


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mixing of whole numbers; different keys stay different."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0..n-1 without storing them, in about 4 bits a key.

    A level gives each key a slot; keys alone in theirs are settled, the others go on to
    the next, smaller level.  A key's number is the count of settled slots before its own.
    """

    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes, self.bits = sizes, bits
        self._taken = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).astype(bool)
        self._before = np.cumsum(self._taken) - self._taken

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            sizes.append(2 * len(keys))
            slots = (_mix(keys, len(sizes)) % np.uint64(sizes[-1])).astype(np.int64)
            held = np.bincount(slots, minlength=sizes[-1])
            levels.append(held == 1)
            keys = keys[held[slots] > 1]
        return cls(sizes, np.packbits(np.concatenate(levels)).tobytes())

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or an arbitrary one for a key that was not built in."""
        found, open_, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes, 1):
            slots = first + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            taken = self._taken[slots]
            found[open_[taken]] = self._before[slots[taken]]
            open_, first = open_[~taken], first + size
        return found


def _hashed(keys: list[int | None]) -> np.ndarray:
    """One hash per document: of its key and, where keys repeat, its number among them."""
    values = np.array([_NO_KEY if k is None else k for k in keys], np.int64)
    new = np.r_[True, values[1:] != values[:-1]]
    copy = np.arange(len(values)) - np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    return _mix(values, 0) + _mix(copy, 7) * (copy > 0)


def _fingerprints(hashed: np.ndarray) -> np.ndarray:
    return (_mix(hashed, 99) >> np.uint64(32)).astype("<u4")


def write_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                shard_tokens: int = 4_000_000) -> None:
    """Write the ids of all documents, in ascending ``doc_id`` order, as a store at ``path``.

    Each document ends with ``end_id``; a null or empty text is that id alone.  Repeated and
    null keys keep a place each, nulls first.  An empty table makes a store without shards.
    A shard is closed once it holds ``shard_tokens``, so a longer document makes a longer one.
    """
    tokenizer = definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def shard(number: int, start: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
        hashed = _hashed(keys)
        index = PerfectHash.build(hashed)
        order = np.argsort(index(hashed))
        ends = np.cumsum([len(x) // 4 for x in ids])
        known = [k for k in keys if k is not None]
        places = np.stack([np.r_[0, ends[:-1]], ends], axis=1)[order].astype("<i8")
        row = {"part": TaskContext.get().partitionId(), "shard": number,
               "first_key": known[0] if known else None, "last_key": known[-1] if known else None,
               "start": start, "n_tokens": int(ends[-1]), "ids": b"".join(ids), "keys": keys,
               "hash_sizes": index.sizes, "hash_bits": index.bits,
               "fingerprints": _fingerprints(hashed[order]).tobytes(), "places": places.tobytes()}
        types = {"part": pa.int32(), "shard": pa.int32(), "keys": pa.list_(pa.int64()),
                 "hash_sizes": pa.list_(pa.int64())}
        binary = {"ids", "hash_bits", "fingerprints", "places"}
        return pa.RecordBatch.from_arrays(
            [pa.array([v], types.get(k, pa.binary() if k in binary else pa.int64())) for k, v in row.items()],
            list(row))

    def write_task(batches):
        encode = encoder(tokenizer).encode
        keys, ids, held, start, number = [], [], 0, 0, 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                keys.append(key)
                ids.append(encode(text.decode()) + end)
                held += len(ids[-1]) // 4
                if held >= shard_tokens:
                    yield shard(number, start, keys, ids)
                    keys, ids, held, start, number = [], [], 0, start + held, number + 1
        if keys:
            yield shard(number, start, keys, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write_task, SHARDS).write.option("compression", "zstd").parquet(path)


def _find(row: dict, keys: list[int | None]) -> list[tuple[int, int] | None]:
    """The first and last place of each key's ids in a shard, or None where it isn't there."""
    hashed = _hashed(keys)
    at = PerfectHash(row["hash_sizes"], row["hash_bits"])(hashed)
    here = (at >= 0) & (np.frombuffer(row["fingerprints"], "<u4")[at] == _fingerprints(hashed))
    places = np.frombuffer(row["places"], "<i8").reshape(-1, 2)[at].tolist()
    return [tuple(place) if ok else None for ok, place in zip(here, places)]


def _documents(shards: DataFrame, wanted: list[int] | None) -> DataFrame:
    """``doc_id``, ``start`` within the part, ``n_tokens`` and ``ids`` through the shards' indexes."""
    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                keys = row["keys"] if wanted is None else wanted
                found = [(k, *place) for k, place in zip(keys, _find(row, keys)) if place]
                key, first, last = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(key), pa.int32()), pa.array(key, pa.int64()),
                     pa.array([row["start"] + a for a in first], pa.int64()),
                     pa.array([b - a for a, b in zip(first, last)], pa.int64()),
                     pa.array([row["ids"][4 * a:4 * b] for a, b in zip(first, last)], pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    columns = ["part", "start", "ids", "hash_sizes", "hash_bits", "fingerprints", "places"]
    return (shards.select(*columns, *(["keys"] if wanted is None else []))
            .mapInArrow(read, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and its ``ids``."""
    shards = spark.read.schema(SHARDS).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # a row per write task
    before = dict(zip([p.part for p in parts], np.cumsum([0] + [p.n for p in parts]).tolist()))
    starts = spark.createDataFrame(list(before.items()), "part int, before bigint")
    return (_documents(shards, None).join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def look_up(spark: SparkSession, path: str, keys: Iterable[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents with these keys; absent keys give no row.

    Only shards whose key range holds one of them are read.  Of repeated keys the first counts.
    """
    keys = sorted(set(keys))
    shards = spark.read.schema(SHARDS).parquet(path)
    in_range = F.lit(False)
    for key in keys:
        in_range |= F.lit(key).between(F.col("first_key"), F.col("last_key"))
    return _documents(shards.where(in_range), keys).select("doc_id", "ids")
