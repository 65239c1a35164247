"""Files of token ids with constant-time access by document key.

A corpus is written as blocks, in the order of its integer document keys.  A
block holds the raw ids of consecutive documents, one after another, and a
minimal perfect hash of their keys: it gives each document a slot of its own
among as many slots as there are documents, where its place in the ids and a
fingerprint of its key are kept.  The fingerprint tells keys that are not in
the block.  Blocks are rows of Parquet files, so any store that Spark writes
to can hold them, and only finished tasks leave any.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.tokenizing import END, word_tokenizer
from roadlake.llm.workers import map_batches

BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = (
    "shard int, block int, first_token long, n_tokens long, first_key long, last_key long, first_copy long, "
    "keys array<bigint>, id_bytes int, ids binary, level_bits array<int>, bits binary, fingerprints binary, "
    "starts binary"
)
# Bits of the hash for each key on every level; more bits place more keys on the first levels.
BITS_PER_KEY = 2


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def record_hash(keys: np.ndarray, missing: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Hash of each record: its key (or that it has none) and which copy of that key it is."""
    hashed = np.where(missing, np.uint64(0x9E3779B97F4A7C15), mixed(keys.view(np.uint64)))
    return np.where(copies > 0, mixed(hashed + copies.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)), hashed)


class PerfectHash:
    """Minimal perfect hash: on each level, the keys alone on their bit stay, and the others go on to the next."""

    def __init__(self, level_bits: Sequence[int], bits: np.ndarray):
        self.level_bits, self.bits = level_bits, bits
        self._before = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        """For distinct ``hashes``."""
        levels, rest = [], hashes
        while len(rest):
            if len(levels) > 100:
                raise ValueError("two records have the same hash")
            at = cls._positions(rest, len(levels), BITS_PER_KEY * len(rest))
            counts = np.bincount(at, minlength=BITS_PER_KEY * len(rest))
            levels.append(counts == 1)
            rest = rest[counts[at] > 1]
        return cls([len(x) for x in levels], np.concatenate(levels) if levels else np.zeros(0, bool))

    @staticmethod
    def _positions(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mixed(hashes + np.uint64(level + 1)) % np.uint64(bits)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, from 0; hashes that were not built in get any slot, or -1."""
        found, first = np.full(len(hashes), -1, np.int64), 0
        for level, bits in enumerate(self.level_bits):
            at = first + self._positions(hashes, level, bits)
            here = (found < 0) & self.bits[at]
            found[here] = self._before[at[here]]
            first += bits
        return found


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype("<u4")


def _block(shard: int, block: int, first_token: int, keys: list, first_copy: int, copies: np.ndarray, ids: list) -> dict:
    """One row of the file."""
    missing = np.array([k is None for k in keys])
    hashes = record_hash(np.array([k or 0 for k in keys], np.int64), missing, copies)
    index = PerfectHash.build(hashes)
    slots = index.slots(hashes)
    joined = np.frombuffer(b"".join(ids), "<u4")
    id_bytes = 2 if joined.max(initial=0) < 1 << 16 else 4
    ends = np.cumsum([len(x) // 4 for x in ids])
    # Start and end of each document in the block's ids, by slot.
    places = np.zeros((len(keys), 2), "<u4")
    places[slots, 0], places[slots, 1] = np.concatenate([[0], ends[:-1]]), ends
    fingerprints = np.zeros(len(keys), "<u4")
    fingerprints[slots] = _fingerprints(hashes)
    return {
        "shard": shard, "block": block, "first_token": first_token, "n_tokens": len(joined),
        "first_key": keys[0], "last_key": keys[-1], "first_copy": first_copy, "keys": keys,
        "id_bytes": id_bytes, "ids": joined.astype(f"<u{id_bytes}").tobytes(),
        "level_bits": index.level_bits, "bits": np.packbits(index.bits).tobytes(),
        "fingerprints": fingerprints.tobytes(), "starts": places.tobytes(),
    }


class Block:
    """A block read back."""

    def __init__(self, row: dict):
        total = sum(row["level_bits"])
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8))[:total].astype(bool)
        self._index = PerfectHash(row["level_bits"], bits)
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self._places = np.frombuffer(row["starts"], "<u4").reshape(-1, 2)
        self._ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which records are here, and their start and end in the block's ids."""
        if not len(self._fingerprints):
            return np.zeros(len(hashes), bool), np.zeros((len(hashes), 2), np.int64)
        slots = self._index.slots(hashes)
        here = (slots >= 0) & (self._fingerprints[slots] == _fingerprints(hashes))
        return here, self._places[slots]

    def ids(self, start: int, end: int) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        return self._ids[start:end].astype("<u4").tobytes()


def _copies(keys: list, last: tuple | None) -> np.ndarray:
    """Which copy of its key each record of sorted ``keys`` is, after the record ``last`` (key, copy)."""
    copies = np.zeros(len(keys), np.int64)
    previous = last
    for i, key in enumerate(keys):
        if previous is not None and previous[0] == key:
            copies[i] = previous[1] + 1
        previous = (key, int(copies[i]))
    return copies


def write_token_files(docs: DataFrame, path: str, tokenizer: str, text: str = "text", key: str = "doc_id") -> None:
    """Write the ids of all documents and their end ids to the new folder ``path``, by ascending ``key``.

    ``key`` is an integer column.  Documents without a key come first; those
    with equal keys follow each other and are told apart by their copy
    number.  A NULL text has the end id alone.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        schema = pa.schema([
            ("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
            ("first_key", pa.int64()), ("last_key", pa.int64()), ("first_copy", pa.int64()),
            ("keys", pa.list_(pa.int64())), ("id_bytes", pa.int32()), ("ids", pa.binary()),
            ("level_bits", pa.list_(pa.int32())), ("bits", pa.binary()), ("fingerprints", pa.binary()),
            ("starts", pa.binary()),
        ])
        block, first_token, last = 0, 0, None
        keys, ids, size = [], [], 0

        def closed() -> pa.RecordBatch:
            nonlocal block, first_token, last, keys, ids, size
            copies = _copies(keys, last)
            row = _block(shard, block, first_token, keys, int(copies[0]), copies, ids)
            last = (keys[-1], int(copies[-1]))
            block, first_token = block + 1, first_token + size
            keys, ids, size = [], [], 0
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc, encoded in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                keys.append(doc)
                ids.append(encoded + END)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield closed()
        if keys:
            yield closed()

    by_key = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = by_key.repartitionByRange("key").sortWithinPartitions("key")
    map_batches(ordered, blocks, BLOCK_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the files at ``path``, each found by its key.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit).
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, block = row["keys"], Block(row)
                copies = _copies(keys, (keys[0], row["first_copy"] - 1) if row["first_copy"] else None)
                missing = np.array([k is None for k in keys])
                here, places = block.find(record_hash(np.array([k or 0 for k in keys], np.int64), missing, copies))
                if not here.all():
                    raise ValueError(f"block {row['block']} of shard {row['shard']} lacks documents that it lists")
                places = places.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(keys), pa.int32()), pa.array(keys, pa.int64()),
                        pa.array(places[:, 0] + row["first_token"]), pa.array(places[:, 1] - places[:, 0]),
                        pa.array([block.ids(a, b) for a, b in places.tolist()], pa.binary()),
                    ],
                    ["shard", "key", "start", "n_tokens", "ids"],
                )

    # One row for each task that wrote, however large the corpus.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("shard_start"))
    found = map_batches(blocks, documents, "shard int, key long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(starts), "shard").select(
        "key", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def fetch(spark: SparkSession, path: str, keys: Sequence[int]) -> DataFrame:
    """``key`` and ``ids`` of the documents with the given keys; of documents with equal keys, the first.

    Only blocks whose range of keys holds one of them are read.
    """
    wanted = np.array(sorted(set(keys)), np.int64)
    hashes = record_hash(wanted, np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64))
    in_range = F.lit(False)
    if len(wanted):
        in_range = (F.col("first_key").isNull() | (F.col("first_key") <= int(wanted[-1]))) & (F.col("last_key") >= int(wanted[0]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # A fingerprint has 32 bits, so the range of the keys is checked too.
                block, low = Block(row), np.iinfo(np.int64).min if row["first_key"] is None else row["first_key"]
                here, places = block.find(hashes)
                here &= (wanted >= low) & (wanted <= row["last_key"])
                ids = [block.ids(a, b) for a, b in places[here].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(wanted[here]), pa.array(ids, pa.binary())], ["key", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path).where(in_range).drop("keys")
    return map_batches(blocks, find, "key long, ids binary")
