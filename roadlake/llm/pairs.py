"""Exact link counts between similar items, without listing the pairs of a group.

Both similarity joins of this package work in the same way.  Equal items form
one node.  Candidate buckets give links that connect similar nodes, and the
connected groups are then compared exactly, all pairs of a group.  Large
buckets and groups are split into blocks of bounded size, which tasks on all
executors compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.components import connected_components, spanning_roots
from roadlake.llm.storage import stored
from roadlake.llm.workers import map_batches

# Turns the items of some rows into something that can be sliced; tells which of a slice's items are similar.
Prepare = Callable[[pa.Array], object]
Similar = Callable[[object], np.ndarray]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rows sorted by their first column, cut where its value changes: tables and the bounds of their groups."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        table = rows if rest is None else pa.concat_tables([rest, rows])
        groups = table.column(0).to_numpy()
        bounds = np.flatnonzero(np.diff(groups)) + 1
        rest = table
        if len(bounds):
            # The last group may go on in the next batch.
            yield table.slice(0, bounds[-1]).combine_chunks(), [0, *bounds.tolist()]
            rest = table.slice(bounds[-1])
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), [0, rest.num_rows]


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)


def _unconnected_parts(large: DataFrame, links: DataFrame, limit: int) -> DataFrame:
    """``bucket`` and ``node`` for the pairs of nodes in ``large`` (``bucket``, ``node``) that ``links`` leave unconnected.

    Each bucket's largest connected group needs no comparison within itself.
    Its nodes and all others are cut into parts of about ``limit``, and every
    two parts form a bucket of their own, save two parts of that group.
    """
    grouped = stored(
        large.join(connected_components(links), "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component")
        )
    )
    groups = grouped.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = groups.groupBy("bucket").agg(
        F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("size")
    ).where("largest.size < size")
    others = F.ceil((F.col("size") - F.col("largest.size")) / limit)
    parts = others + F.ceil(F.col("largest.size") / limit)
    # The largest group's parts are numbered after those of the others.
    connected = F.col("component") == F.col("largest.component")
    own = F.when(connected, others + F.pmod(F.xxhash64("node", "bucket"), parts - others)).otherwise(
        F.pmod(F.xxhash64("node", "bucket"), others)
    )
    partners = F.sequence(F.lit(0).cast("long"), F.when(connected, others).otherwise(parts) - 1)
    return grouped.join(largest, "bucket").select("bucket", "node", own.alias("own"), F.explode(partners).alias("partner")).where(
        "own != partner"
    ).select(F.xxhash64("bucket", F.least("own", "partner"), F.greatest("own", "partner")).alias("bucket"), "node")


def links_in_buckets(buckets: DataFrame, items: DataFrame, prepare: Prepare, similar: Similar, limit: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar nodes of each bucket.

    ``buckets`` has ``bucket`` and ``node``, ``items`` has ``node`` and
    ``item``.  A bucket of more than ``limit`` nodes is first compared in
    parts, each with the bucket's smallest node, which connects near copies of
    one item.  What is not connected by then is compared across all parts.
    """
    sizes = stored(buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1"))
    parts = F.ceil(F.col("size") / limit)
    part = F.pmod(F.xxhash64("node", "bucket"), parts)
    placed = buckets.join(sizes, "bucket").select(F.xxhash64("bucket", part).alias("bucket"), "node")
    firsts = sizes.where(parts > 1).select(
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: F.xxhash64("bucket", p))).alias("bucket"),
        F.col("first").alias("node"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            nodes, prepared = table.column("node").to_numpy(), prepare(_column(table, "item"))
            roots = np.arange(len(nodes))
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                if high - low > 1:
                    a, b = np.nonzero(np.triu(similar(prepared[low:high]), 1))
                    if len(a):
                        roots[low:high] = low + spanning_roots(high - low, a, b)
            other = nodes[roots]
            linked = other != nodes
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(other[linked])], ["a", "b"])

    def links_of(parted: DataFrame) -> DataFrame:
        together = parted.join(items, "node").select("bucket", "node", "item")
        # In order of the nodes, a group's links lead to its smallest ones in every bucket, so few of them differ.
        ordered = together.repartition("bucket").sortWithinPartitions("bucket", "node")
        return map_batches(ordered, compare, "a long, b long").distinct()

    links = links_of(placed.union(firsts))
    large = sizes.where(parts > 1).select("bucket")
    if large.isEmpty():
        return links
    links = stored(links)
    return links.union(links_of(_unconnected_parts(buckets.join(large, "bucket"), links, limit)))


def compare_groups(members: DataFrame, prepare: Prepare, similar: Similar, block: int) -> DataFrame:
    """``node``, ``root`` and ``linked`` for every node and block that it was compared with.

    ``members`` has ``component``, ``size`` (nodes of it), ``node``,
    ``copies`` and ``item``.  A component is cut into blocks, and each pair of
    blocks is compared on its own.
    """
    blocks = F.ceil(F.col("size") / block).cast("long")
    own = F.pmod(F.xxhash64("node"), blocks)
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(
            F.xxhash64("component", F.least(own, other), F.greatest(own, other)).alias("cell"),
            (own < other).alias("first_side"), (own == other).alias("alone"),
        ),
    )
    placed = members.select(F.explode(cells).alias("at"), "node", "copies", "item").select(
        "at.cell", "node", "copies", "at.first_side", "at.alone", "item"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            first_side, alone = table.column("first_side").to_numpy(), table.column("alone").to_numpy()
            roots, linked = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
            prepared = prepare(_column(table, "item"))
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                links = similar(prepared[low:high]) & (nodes[low:high, None] != nodes[None, low:high])
                side = first_side[low:high]
                links &= alone[low:high, None] | (side[:, None] != side[None, :])
                linked[low:high] = links @ copies[low:high]
                roots[low:high] = low + spanning_roots(high - low, *np.nonzero(np.triu(links, 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(nodes[roots]), pa.array(linked)], ["node", "root", "linked"]
            )

    ordered = placed.repartition("cell").sortWithinPartitions("cell", "node")
    return map_batches(ordered, compare, "node long, root long, linked long")


def count_links(
    rows: DataFrame, links: DataFrame, items: Callable[[DataFrame], DataFrame], prepare: Prepare, similar: Similar, block: int
) -> DataFrame:
    """``key``, ``component_id`` and ``n_links`` of every row of ``rows`` (``key``, ``node``).

    Rows with equal ``node`` are copies and linked.  ``links`` are the
    candidate links between nodes; ``items`` adds the ``item`` to compare to a
    table with ``node`` and ``first`` (smallest key of the node).  The
    component's id is its smallest key.  A row without a node has no links.
    """
    nodes = stored(
        rows.where(F.col("node").isNotNull()).groupBy("node").agg(
            F.count("*").alias("copies"), F.min("key").alias("first")
        )
    )
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = items(groups.join(sizes, "component").join(nodes, "node"))
    compared = stored(compare_groups(members, prepare, similar, block))
    linked = compared.groupBy("node").agg(F.sum("linked").alias("linked"))
    components = connected_components(compared.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))

    group: Column = F.coalesce("component", "node")
    named = nodes.join(components, "node", "left").join(linked, "node", "left").withColumn("group", group)
    ids = named.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = named.join(ids, "group").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    return rows.join(classes, "node", "left").select(
        "key", F.coalesce("component_id", "key").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
