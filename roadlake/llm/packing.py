"""Packing of tokenized documents into training sequences of one length.

A document longer than a sequence is first cut into full ones.  What remains
of each document is placed whole, longest first, into the open sequence with
the least room that still takes it.  A segment tree over the amounts of room
finds that sequence in as many steps as the sequence length has bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.tokenizing import END, word_tokenizer
from roadlake.llm.workers import map_batches

# Tokens packed together: 1,024 sequences of 2,048, so that what stays open at the end hardly counts.
POOL_TOKENS = 1 << 21
# Sequences that one task can number.
TASK_SEQUENCES = 1 << 33


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree that counts them."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._counts[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self._by_room.setdefault(room, []).append(sequence)
        self._count(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of at least ``length``: its number and room."""
        node = length + self._leaves
        if not self._counts[node]:
            # Up to the first subtree on the right that has any, then down to its leftmost leaf.
            while node > 1 and (node & 1 or not self._counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._counts[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return self._by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences; no piece is above ``capacity``."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, used = OpenSequences(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = opened.tightest(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence, room = found
        sequences[piece], offsets[piece] = sequence, capacity - room
        if room > length:
            opened.add(sequence, room - length)
    return sequences, offsets, used


def _pack_pool(keys: pa.Array, ids: list[bytes], capacity: int, first: int) -> tuple[list[pa.Array], int]:
    """The columns of all pieces of some documents, and the number of sequences they fill."""
    tokens = np.array([len(x) // 4 for x in ids], np.int64)
    pieces = -(-tokens // capacity)
    owner = np.repeat(np.arange(len(ids)), pieces)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(tokens[owner] - start, capacity)
    sequence, offset, used = best_fit_decreasing(length, capacity)
    cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(owner.tolist(), start.tolist(), length.tolist(), strict=True)]
    columns = [
        keys.take(pa.array(owner)),
        pa.array(start), pa.array(length), pa.array(cut, pa.binary()), pa.array(tokens[owner]),
        pa.array(sequence + first), pa.array(offset),
    ]
    return columns, used


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    Each document is its text's ids, by the tokenizer file at ``tokenizer``,
    and the end id; a NULL text is like an empty one.  Returns ``key``,
    ``start`` (of the piece in its document), ``length``, ``ids`` (of the
    piece, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (in the sequence, gapless from 0).  Every partition packs its
    own documents, ``POOL_TOKENS`` at a time, so nothing is shuffled and a
    lost task is simply run again.  Repeated rows are packed each.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        first = TaskContext.get().partitionId() * TASK_SEQUENCES
        keys, ids, size = [], [], 0

        def pooled() -> Iterator[pa.RecordBatch]:
            nonlocal first
            columns, used = _pack_pool(pa.concat_arrays(keys), ids, capacity, first)
            first += used
            table = pa.Table.from_arrays(columns, names)
            yield from table.to_batches(max_chunksize=4096)

        for batch in batches:
            encoded = [x + END for x in encoder.encode(batch.column(1).to_pylist())]
            keys.append(batch.column(0))
            ids += encoded
            size += sum(map(len, encoded)) // 4
            if size >= POOL_TOKENS:
                yield from pooled()
                keys, ids, size = [], [], 0
        if keys:
            yield from pooled()

    documents = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return map_batches(documents, pack, schema).withColumnRenamed("key", key)
