"""Compression of vectors to short codes by product quantisation.

Vectors become small integers and are cut into parts.  Each position has a
codebook, and a vector's code names the nearest entry for each of its parts.
Codebooks are trained by a few turns of assigning all parts and averaging
them; tasks send only sums for each entry, so nothing grows with the number
of vectors.

The nearest entry is found by an Orchard search.  Every entry has a list of
the others, nearest first.  A search walks along the list of the best entry so
far, goes on in another entry's list once that one is nearer, and stops where
the list is beyond twice the distance to the best: no entry further on can be
nearer.  A task searches for all parts of a batch at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.workers import map_batches

# Components are whole numbers of this fraction.
STEPS = 256
# The largest component that keeps all sums of squares and of components within 64 bits.
LARGEST = 1 << 20
# Vectors searched for at once.
TOGETHER = 4096


@dataclass(frozen=True)
class Codebooks:
    """``entries`` holds whole numbers by part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class OrchardSearch:
    """Finds nearest entries of one codebook."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        self._lists = np.argsort(apart, axis=1, kind="stable")
        self._apart = np.take_along_axis(apart, self._lists, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each point, the first of equally near ones, and its squared distance."""
        n, size = len(points), len(self._entries)
        best = np.zeros(n, np.int64)
        distance = ((points - self._entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, size), bool)
        visited[:, 0] = True
        active, place = np.arange(n), np.zeros(n, np.int64)
        while len(active):
            current, at = best[active], place[active]
            # Distances are squared, so twice the distance is four times this one.
            going = self._apart[current, at] <= 4 * distance[active]
            active, current, at = active[going], current[going], at[going]
            other = self._lists[current, at]
            place[active] = at + 1
            new = ~visited[active, other]
            seen, other = active[new], other[new]
            visited[seen, other] = True
            found = ((points[seen] - self._entries[other]) ** 2).sum(axis=1)
            nearer = (found < distance[seen]) | ((found == distance[seen]) & (other < best[seen]))
            moved = seen[nearer]
            best[moved], distance[moved], place[moved] = other[nearer], found[nearer], 0
            active = active[place[active] < size]
        return best, distance


def _usable(vector: Column, length: int) -> Column:
    """Whether a vector has this many components, all of them finite and of a size that can be encoded."""
    return F.coalesce((F.size(vector) == length) & F.forall(vector, _encodable), F.lit(False))


def _encodable(x: Column) -> Column:
    return F.coalesce(F.abs(x) <= LARGEST, F.lit(False))


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """The components of vectors of one length as whole numbers, by vector, part and position."""
    flat = vectors.flatten().to_numpy().astype(np.float64)
    return np.floor(STEPS * flat).astype(np.int64).reshape(len(vectors), parts, -1)


def _search(searches: list[OrchardSearch], cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each part of each vector, and their squared distances."""
    found = [search.nearest(cut[:, part]) for part, search in enumerate(searches)]
    return np.stack([x for x, _ in found], axis=1), np.stack([x for _, x in found], axis=1)


def train_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id", vector: str = "embedding"
) -> Codebooks | None:
    """One codebook of ``entries`` entries for each of ``parts`` equal parts of the vectors; None without any vector.

    They begin as the parts of the vectors with the smallest keys (fewer where
    there are fewer vectors).  In each round every part of every vector goes to
    its nearest entry, and each entry becomes the mean of its parts, rounded
    down; an entry without parts stays.  Vectors that are NULL or empty, that
    hold NULL or non-finite components or such above ``LARGEST``, or whose
    length is not that of the first usable one are left out.
    """
    finite = vectors.where((F.size(vector) > 0) & F.forall(vector, _encodable))
    by_key = [F.col(key).asc_nulls_last(), F.col(vector)]
    first = finite.orderBy(*by_key).select(F.size(vector)).first()
    if first is None:
        return None
    length = first[0]
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    usable = vectors.where(_usable(F.col(vector), length)).select(F.col(key), F.col(vector))
    begin = [row[vector] for row in usable.orderBy(*by_key).limit(entries).collect()]
    codebooks = _parts(pa.array(begin, pa.list_(pa.float64())), parts).transpose(1, 0, 2)

    for _ in range(rounds):

        def assign(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            searches = [OrchardSearch(x) for x in codebooks]
            sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                for low in range(0, batch.num_rows, TOGETHER):
                    cut = _parts(batch.column(0).slice(low, TOGETHER), parts)
                    nearest, _ = _search(searches, cut)
                    for part in range(parts):
                        np.add.at(sums[part], nearest[:, part], cut[:, part])
                        counts[part] += np.bincount(nearest[:, part], minlength=counts.shape[1])
            used = np.argwhere(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]),
                    pa.array(list(sums[counts > 0]), pa.list_(pa.int64())),
                ],
                ["part", "entry", "n", "sums"],
            )

        sent = map_batches(usable.select(vector), assign, "part long, entry long, n long, sums array<bigint>")
        totals = sent.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(length // parts))).alias("sums")
        )
        codebooks = codebooks.copy()
        # One row for each entry that any part went to.
        for row in totals.collect():
            codebooks[row["part"], row["entry"]] = [x // row["n"] for x in row["sums"]]
    return Codebooks(codebooks)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``key``, the columns in ``keep``, ``code`` and ``error`` of every vector that the codebooks fit.

    ``code`` has two hexadecimal digits for each part (more where codebooks have over
    256 entries), ``error`` is the squared distance between the vector and
    what its code stands for, in whole steps.  Vectors are left out as in
    :func:`train_codebooks`; repeated ones are encoded each.
    """
    books = codebooks.entries
    parts, size, width = books.shape
    digits = max(2, len(f"{size - 1:x}"))
    fields = {name: vectors.schema[name].dataType for name in (key, *keep)}
    schema = ", ".join([*(f"`{name}` {kind.simpleString()}" for name, kind in fields.items()), "code string, error long"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [OrchardSearch(x) for x in books]
        names = np.array([f"{i:0{digits}x}" for i in range(size)])
        for batch in batches:
            for low in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(low, TOGETHER)
                nearest, distances = _search(searches, _parts(some.column(some.num_columns - 1), parts))
                codes = ["".join(x) for x in names[nearest].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:-1], pa.array(codes, pa.string()), pa.array(distances.sum(axis=1))],
                    [*fields, "code", "error"],
                )

    usable = vectors.where(_usable(F.col(vector), parts * width))
    return map_batches(usable.select(key, *keep, F.col(vector).alias("vector to encode")), encode, schema)


def decode(code: str, codebooks: Codebooks) -> list[float]:
    """The vector that a code stands for."""
    parts, digits = len(codebooks.entries), len(code) // len(codebooks.entries)
    chosen = [codebooks.entries[part, int(code[part * digits : (part + 1) * digits], 16)] for part in range(parts)]
    return (np.concatenate(chosen) / STEPS).tolist()
