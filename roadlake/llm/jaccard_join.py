"""Similarity join of documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form a class, and one of each is compared.
All links are found and counted, see :mod:`roadlake.llm.shingle_links`.

Who only needs the groups and accepts that a few links are missed can name a
lower recall.  Candidates then come from a chosen-path join: each set is embedded as one minimum
hash for each of 64 hash functions, and sets follow random paths along these
values.  At each step a path samples a value; sets that share it stay
together.  Paths split until few sets are left, which are compared with each
other by their values.  Several independent runs make it unlikely that two
similar sets never meet.

Groups are built without listing their pairs.  A bucket yields the pairs that
connect its sets, most alike first, and these are compared exactly.  Later runs
only look for pairs that connect what is still apart, so the work grows with
the number of texts and not with the square of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.components import connected_components, spanning_roots
from roadlake.llm.pairs import whole_groups
from roadlake.llm.shingle_links import shingle_links
from roadlake.llm.shingles import set_hash, shingle_sets
from roadlake.llm.storage import stored
from roadlake.llm.text import wide_hash
from roadlake.llm.workers import map_batches

HASHES = 64
# A bucket of at most so many sets is compared directly.
BUCKET = 1024
# Of a bucket of at most so many sets all similar pairs are taken, which is quicker than to choose among them.
FEW = 3
# Equal values that chance may add to a pair's.
CHANCE = 12
# Steps that the first runs allow for.
STEPS = 2
# Runs before groups are built for the first time.
FIRST_RUNS = 2

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, HASHES, np.uint64)


def _shares(similarity: float) -> list[tuple[float, float]]:
    """The shares of values in which two sets of this similarity may agree, from 0 up, and their probabilities."""
    return [
        (n / HASHES, math.comb(HASHES, n) * similarity**n * (1 - similarity) ** (HASHES - n)) for n in range(HASHES + 1)
    ]


def least_agreement(recall: float, similarity: float) -> float:
    """The share of equal values below which lies at most a tenth of the pairs that ``recall`` lets go."""
    below = 0.0
    for share, probability in _shares(similarity):
        below += probability
        if below > (1 - recall) / 10:
            return share
    return 1.0


def runs_for(recall: float, similarity: float, steps: int) -> int:
    """Runs of so many steps after which two sets of this similarity have met with probability ``recall``.

    A pair stays together over a step with the share of its equal values as
    probability, on each of ``1 / similarity`` sampled values on average.  All
    runs sample the same values, so pairs that agree in few of them count apart.
    """
    extra, least = 1 / similarity - 1, least_agreement(recall, similarity)
    missed = []
    for share, probability in _shares(similarity):
        met = 1.0
        for _ in range(steps):
            lost = 1 - share * met
            met = 1 - lost * (1 - extra + extra * lost)
        if share >= least:
            missed.append((probability, 1 - met))
    runs = 1
    while sum(probability * (1 - alone**runs) for probability, alone in missed) < recall:
        runs += 1
    return runs


def _signatures(docs: DataFrame) -> DataFrame:
    """``row``, ``node`` (128 bits of hash of the shingle set; NULL without shingles) and ``item`` (the minimum hashes)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, values = [], []
            for shingles in shingle_sets(batch.column(1).to_pylist()):
                if not len(shingles):
                    nodes.append(None)
                    values.append(None)
                    continue
                nodes.append(set_hash(shingles))
                lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(shingles), 512):
                    hashed = shingles[i : i + 512, None] * _FACTORS + _SHIFTS
                    lowest = np.minimum(lowest, hashed.min(axis=0))
                values.append((lowest >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.binary()), pa.array(values, pa.list_(pa.int32()))], ["row", "node", "item"]
            )

    kind = docs.schema["row"].dataType.simpleString()
    return map_batches(docs.select("row", "text"), sign, f"row {kind}, node binary, item array<int>")


def _next_paths(path: Column, values: Column, similarity: float) -> Column:
    """The paths that a set takes from ``path``: one sampled value, and a second one now and then."""

    def step(turn: int) -> Column:
        sampled = F.pmod(F.xxhash64(path, F.lit(turn)), F.lit(HASHES)).cast("int")
        return F.xxhash64(path, sampled, F.get(values, sampled))

    second = F.pmod(F.xxhash64(path, F.lit("second")), F.lit(1000)) < round(1000 * (1 / similarity - 1))
    return F.array_distinct(F.when(second, F.array(step(0), step(1))).otherwise(F.array(step(0))))


def _agreement(a: Column, b: Column) -> Column:
    """The share of equal values."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, x: total + x) / HASHES


def _buckets(sets: DataFrame, similarity: float, least: float, runs: range) -> tuple[DataFrame, int]:
    """``bucket`` and ``node``: where the paths of ``runs`` have left the sets in ``sets``; and the steps they took.

    A bucket that keeps the share ``similarity`` of its sets over a step holds
    near copies of one text, which no value parts.  It is cut into random
    parts, each with its first set, which connects them.  Sets that are
    unlike that first one go on along their paths.
    """
    # Each step joins the sets again, which would multiply any that are there twice.
    sets = stored(sets.dropDuplicates(["node"]))
    begun = F.flatten(F.transform(
        F.sequence(F.lit(runs.start), F.lit(runs.stop - 1)), lambda run: _next_paths(F.xxhash64(run), F.col("item"), similarity)
    ))
    paths = sets.select("node", F.explode(begun).alias("bucket"), F.lit(None).cast("long").alias("earlier_size"))
    ended, taken = None, 1
    while True:
        sizes = paths.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
        met = stored(paths.join(sizes, "bucket"))
        small = met.where(F.col("size") <= BUCKET).select("bucket", "node")
        ended = small if ended is None else ended.union(small)
        large = met.where(F.col("size") > BUCKET)
        if large.isEmpty():
            return ended, taken
        dense = F.coalesce(F.col("size") >= similarity * F.col("earlier_size"), F.lit(False))
        parts = F.ceil(F.col("size") / BUCKET)
        # The first set is in all parts, any other in one.
        own = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("node", "bucket"), parts))
        )
        ended = ended.union(
            large.where(dense).select("bucket", "node", F.explode(own).alias("part")).select(F.xxhash64("bucket", "part"), "node")
        )
        firsts = large.where(dense & (F.col("node") == F.col("first"))).join(sets, "node").select(
            "bucket", F.col("item").alias("first_item")
        )
        unlike = F.col("first_item").isNull() | (_agreement(F.col("item"), F.col("first_item")) < least)
        further = F.explode(_next_paths(F.col("bucket"), F.col("item"), similarity))
        paths = large.join(sets, "node").join(firsts, "bucket", "left").where(unlike).select(
            "node", further.alias("bucket"), F.col("size").alias("earlier_size")
        )
        taken += 1


def connecting_pairs(values: np.ndarray, groups: np.ndarray, least: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that connect sets which agree in ``least`` of their values or more, the most alike first.

    ``groups`` numbers the sets' groups from 0; sets of one group are connected
    already.  There are fewer pairs than groups, but for very few sets.  Chance
    decides between pairs about equally alike, so that other buckets of the
    same sets yield others: some pairs turn out not to be similar.
    """
    n = len(values)
    equal = np.zeros((n, n), np.uint8)
    for column in values.T:
        equal += column[:, None] == column[None, :]
    equal[groups[:, None] == groups[None, :]] = 0
    equal[equal < least * HASHES] = 0
    if n <= FEW:
        return np.nonzero(np.triu(equal))
    chance = np.random.default_rng(seed).integers(0, CHANCE, (n, n), np.uint8)
    equal = np.where(equal > 0, equal + np.maximum(chance, chance.T), 0).astype(np.uint8)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    while equal.any():
        partner, sets = equal.argmax(axis=1), np.arange(n)
        likeness = equal[sets, partner]
        # The best pair of each group; among equally good ones the first.
        order = np.lexsort((sets, -likeness.astype(int), groups))
        best = order[np.diff(groups[order], prepend=-1) != 0]
        best = best[likeness[best] > 0]
        pairs.append((best, partner[best]))
        groups = spanning_roots(n, groups[best], groups[partner[best]])[groups]
        equal[groups[:, None] == groups[None, :]] = 0
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int),) * 2


def _candidates(buckets: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Distinct pairs ``a``, ``b`` that connect the sets of each bucket across the groups they are in."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            nodes, groups = table.column("node"), table.column("group").to_numpy()
            values = table.column("item").combine_chunks().flatten().to_numpy().reshape(-1, HASHES)
            codes, first, second = table.column("bucket").to_numpy().view(np.uint64), [], []
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                own = np.unique(groups[low:high], return_inverse=True)[1]
                if own.any():
                    a, b = connecting_pairs(values[low:high], own, least, int(codes[low]))
                    first.append(low + np.minimum(a, b))
                    second.append(low + np.maximum(a, b))
            if first:
                sides = [nodes.take(pa.array(np.concatenate(x))).combine_chunks() for x in (first, second)]
                yield pa.RecordBatch.from_arrays(sides, ["a", "b"])

    together = buckets.join(sets, "node").select("bucket", "node", "item", "group")
    ordered = together.repartition("bucket").sortWithinPartitions("bucket", "node")
    return map_batches(ordered, compare, "a binary, b binary").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a``, ``b`` and ``similarity`` of the pairs whose texts (``node``, ``text``) are similar indeed."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [shingle_sets(batch.column(i).to_pylist()) for i in (2, 3)]
            found = np.empty(batch.num_rows)
            for i, (a, b) in enumerate(zip(*sides, strict=True)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                found[i] = common / (len(a) + len(b) - common)
            rows = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found)], ["a", "b", "similarity"])
            yield rows.filter(pa.array(found >= similarity))

    one, other = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return map_batches(both, compare, "a binary, b binary, similarity double")


def similar_classes(docs: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """The classes of ``docs`` (``row`` and ``text``), and pairs of similar ones.

    Returns ``row`` and ``node`` for each row, where texts with equal shingle
    sets have the same ``node``, and ``a``, ``b`` and ``similarity`` of
    pairs of nodes that connect every group.
    """
    documents = docs.select("row", "text", wide_hash(F.col("text")).alias("text_hash"))
    signed = stored(_signatures(documents.select(F.struct("row", "text_hash").alias("row"), "text")))
    sets = stored(signed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.any_value("item").alias("item"), F.min("row.text_hash").alias("text_hash")
    ))
    least = least_agreement(recall, similarity)
    groups, links, done, steps = sets.select("node", F.xxhash64("node").alias("group")), None, 0, STEPS
    while (runs := runs_for(recall, similarity, steps)) > done:
        until = runs if done else min(runs, FIRST_RUNS)
        buckets, taken = _buckets(sets.select("node", "item"), similarity, least, range(done, until))
        pairs = stored(_candidates(buckets, sets.join(groups, "node"), least))
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets, "node").select("node", "text_hash")
        # Copies of a text come together in each task first.
        texts = documents.join(wanted, "text_hash").groupBy("node").agg(F.any_value("text").alias("text"))
        found = stored(_similar(pairs, texts, similarity))
        links = found if links is None else links.union(found)
        components = stored(connected_components(links.select("a", "b")))
        groups = sets.select("node").join(components, "node", "left").select(
            "node", F.xxhash64(F.coalesce("component", "node")).alias("group")
        )
        done, steps = until, max(steps, taken)
    return signed.select("row.row", "node"), links


def jaccard_join(
    docs: DataFrame, similarity: float = 0.8, recall: float = 1.0, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``key``, ``class_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of ``similarity`` or more.  Documents with equal sets
    form a class, named by its smallest key; ``n_links`` counts the other
    documents linked directly, copies included; ``component_id`` is the smallest
    key reachable by links, and ``kept`` marks the document with that key.

    All links are found.  With a ``recall`` below 1, the share found of pairs
    that are just similar enough and that nothing else connects, groups are
    built without comparing all their pairs; ``n_links`` is then NULL.  See
    :func:`similar_classes` for these links.

    Texts without words, or NULL, are linked with nothing.  Rows with equal keys
    are compared like any others.  A group's rows without a key take its smallest
    key; where all lack one, ids are NULL and all are kept.
    """
    named = docs.select(F.col(key).alias("row"), F.col(text).cast("string").alias("text"))
    if recall < 1:
        rows, links = similar_classes(named, similarity, recall)
        counts = links.select(F.col("a").alias("node"), F.lit(None).cast("long").alias("n_links")).limit(0)
    else:
        rows, links, counts = shingle_links(named, similarity)
    classes = rows.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("row").alias("class_id"))
    components = connected_components(links.select("a", "b"))
    grouped = stored(
        classes.join(counts, "node", "left").join(components, "node", "left").select(
            "node", "class_id", "n_links", F.coalesce("component", "node").alias("component")
        )
    )
    ids = grouped.groupBy("component").agg(F.min("class_id").alias("component_id"))
    found = rows.join(grouped.join(ids, "component").drop("component"), "node", "left")
    single = F.col("node").isNull()
    return found.select(
        F.col("row").alias(key), F.when(single, F.col("row")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(single & F.lit(recall >= 1), F.lit(0).cast("long")).otherwise(F.col("n_links")).alias("n_links"),
        F.when(single, F.col("row")).otherwise(F.col("component_id")).alias("component_id"),
        (single | F.col("component_id").isNull() | F.coalesce(F.col("row") == F.col("component_id"), F.lit(False))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of linked documents; see :func:`jaccard_join` for ``options``.

    The row with the smallest key stays, one without a key before all others.
    Of rows with equal keys and texts one stays.
    """
    # Different texts may have the same key, so a document is known by both.
    known_by = F.struct(F.col(key).alias("key"), wide_hash(F.col(text).cast("string")).alias("text"))
    joined = jaccard_join(docs.select(known_by.alias("document"), text), key="document", text=text, **options)
    kept = joined.where("kept").select(F.xxhash64("document").alias("at"), F.col("document").alias("stays")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), known_by.alias("document")).withColumn("at", F.xxhash64("document"))
    first = F.row_number().over(Window.partitionBy("at", "document").orderBy(F.lit(0)))
    left = rows.join(kept, (rows["at"] == kept["at"]) & F.col("document").eqNullSafe(F.col("stays"))).drop(kept["at"])
    return left.withColumn("copy", first).where("copy = 1").select("doc.*")
