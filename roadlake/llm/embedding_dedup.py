"""Near-duplicate vectors by cosine similarity.

Random hyperplanes hash each vector to the signs of its projections.  Vectors
of the same label that share all signs of a table meet in a bucket and are
compared exactly there; there are as many tables as it takes for two vectors
at the threshold to meet with the wanted probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.pairs import count_links, links_in_buckets
from roadlake.llm.storage import stored
from roadlake.llm.workers import map_batches

# Vectors for each possible row of signs; sets how many signs a table has.
VECTORS_PER_BUCKET = 512
LEAST_SIGNS = 4
BUCKET = 512


def tables_for(recall: float, cosine: float, signs: int) -> int:
    """Tables after which two vectors at this cosine have shared all signs of one with probability ``recall``."""
    same_sign = 1 - math.acos(cosine) / math.pi
    return math.ceil(math.log(1 - recall) / math.log(1 - same_sign**signs))


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of one row each as an object array, scaled to length 1 in double precision."""
    result = np.empty(len(vectors), object)
    flat, ends = vectors.flatten().to_numpy().astype(np.float64), np.cumsum(vectors.value_lengths().to_numpy())
    for i, (low, high) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)):
        vector = flat[low:high] / np.abs(flat[low:high]).max()
        result[i] = vector / math.sqrt(vector @ vector)
    return result


def _sign_buckets(items: DataFrame, signs: int, tables: int) -> DataFrame:
    """``bucket`` and ``node``: the signs of each vector in each table, apart for each label and dimension."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(signs)
        for batch in batches:
            vectors, rows = _unit_vectors(batch.column(2)), np.arange(batch.num_rows)
            sizes = np.array([len(v) for v in vectors])
            codes = np.zeros((batch.num_rows, tables), np.int64)
            for size in np.unique(sizes):
                planes = np.random.default_rng(size).standard_normal((size, tables * signs))
                own = rows[sizes == size]
                positive = np.stack(vectors[own]) @ planes > 0
                codes[own] = positive.reshape(len(own), tables, signs) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()), pa.array(list(codes), pa.list_(pa.int64()))],
                ["node", "label", "size", "codes"],
            )

    kind = items.schema["label"].dataType.simpleString()
    schema = f"node long, label {kind}, size int, codes array<bigint>"
    coded = map_batches(items.select("node", "label", "item"), hashed, schema)
    return coded.select("node", "label", "size", F.posexplode("codes").alias("table", "code")).select(
        F.xxhash64("label", "size", "table", "code").alias("bucket"), "node"
    )


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, recall: float = 0.9999,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked when their labels are equal and not NULL and their
    cosine, in double precision, is ``cosine`` or more.  ``component_id`` is
    the smallest key reachable by links and ``kept`` marks the vector with
    that key.  Vectors that are NULL, empty or zero, or that hold NULL or
    non-finite components, are linked with nothing.
    """
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(label).isNotNull() & finite & F.exists(value, lambda x: x != 0)
    rows = stored(
        vectors.select(
            F.col(key).alias("key"), F.col(label).alias("label"), value.alias("item"),
            F.when(usable, F.xxhash64(label, vector)).alias("node"),
        )
    )
    items = stored(
        rows.where(F.col("node").isNotNull()).groupBy("node").agg(
            F.any_value("label").alias("label"), F.any_value("item").alias("item")
        )
    )
    signs = max(LEAST_SIGNS, round(math.log2(max(1, items.count()) / VECTORS_PER_BUCKET)))
    buckets = _sign_buckets(items, signs, tables_for(recall, cosine, signs))

    def similar(units: np.ndarray) -> np.ndarray:
        matrix = np.stack(units)
        return matrix @ matrix.T >= cosine

    compared = items.select("node", "item")
    links = links_in_buckets(buckets, compared, _unit_vectors, similar, BUCKET)
    counted = count_links(
        rows.select("key", "node"), links, lambda members: members.join(compared, "node"), _unit_vectors, similar, BUCKET
    )
    return counted.select(
        F.col("key").alias(key), "n_links", "component_id",
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
