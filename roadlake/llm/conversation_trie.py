"""A trie of conversations that begin alike, as a table of its nodes.

Conversations become paths of turn ids and are put into containers, as in a
burst trie.  At first one container holds them all.  A container with too
many conversations bursts: its beginning becomes a head of the trie, and its
conversations move to containers by their next turn.  The remaining containers
are spread over all tasks; each is sorted and swept once, which gives the
nodes below its beginning.  The few heads are added up from their containers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.storage import checkpointed
from roadlake.llm.workers import map_batches

# Bytes of a turn's id, so that equal ids mean equal turns in a corpus of any size.
ID = 16
# A container of more conversations bursts ...
CONTAINER = 1024
# ... but never so many that a level of the trie has more heads than this.
HEADS = 10_000
# What a row of the sweep stands for.
NODE, TOP, ENDS = 0, 1, 2
NO_ENDS = hashlib.sha256(b"").hexdigest()


@dataclass
class _Node:
    """A node whose conversations are still coming in."""

    characters: int
    first: object = None
    n_convs: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None
    children: list[tuple] = field(default_factory=list)

    def add(self, first: object, n_convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n_convs += n_convs

    def end(self, key: object) -> None:
        """Count a conversation that ends here; these come in the order of their keys."""
        if self.ends is None:
            self.ends = hashlib.sha256(str(key).encode())
        else:
            self.ends.update(f",{key}".encode())
        self.add(key, 1)

    def row(self, depth: int) -> tuple:
        """The node's columns, after all conversations of its subtree."""
        self.saved += (self.n_convs - 1) * self.characters
        self.n_leaves = self.n_leaves or 1
        ends = NO_ENDS if self.ends is None else self.ends.hexdigest()
        return self.first, depth, self.n_convs, len(self.children), self.n_leaves, self.saved, ends


def _common(a: bytes, b: bytes, low: int) -> int:
    """Turns that two paths have in common; at least ``low`` are."""
    high = min(len(a), len(b)) // ID
    while low < high and a[low * ID : (low + 1) * ID] == b[low * ID : (low + 1) * ID]:
        low += 1
    return low


def sweep(rows: Iterator[tuple[bytes, bool, bytes, object, list[int]]]) -> Iterator[tuple]:
    """The nodes of containers, from their conversations in order.

    Each row has its container's beginning, whether that is a head of the trie
    (the container then holds the conversations that end there), the
    conversation's path and key and the code points of its turns.  Yields a
    node's columns, its parent's key, what it stands for, and for anything but
    finished nodes the beginning and its code points.  Only the nodes on one
    path are open at a time, each with its children.
    """
    stack: list[_Node] = []
    container = path = characters = None
    ended = False

    def close(depth: int) -> Iterator[tuple]:
        """Finish all open nodes below ``depth``; at the container's top, its own node too."""
        base = len(container) // ID
        while stack and base + len(stack) - 1 > depth:
            node = stack.pop()
            at = base + len(stack)
            row = node.row(at)
            for child in node.children:
                yield *child, node.first, NODE, None, None
            if stack:
                parent = stack[-1]
                parent.children.append(row)
                parent.add(node.first, node.n_convs)
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
            else:
                kind = ENDS if ended else TOP if at else NODE
                yield *row, None, kind, *((container, characters[:at]) if at or ended else (None, None))

    for begins, is_head, turns, key, counts in rows:
        if begins != container or is_head != ended or path is None:
            if path is not None:
                yield from close(-1)
            container, ended, common = begins, is_head, len(begins) // ID
            characters = counts
            stack.append(_Node(counts[common - 1] if common else 0))
        else:
            common = _common(path, turns, len(container) // ID)
            yield from close(common)
        stack.extend(_Node(n) for n in counts[common : len(turns) // ID])
        path = turns
        stack[-1].end(key)
    if path is not None:
        yield from close(-1)


def _beginning(path: Column, turns: Column) -> Column:
    return F.substring(path, F.lit(1), turns * ID)


def _burst(paths: DataFrame) -> set[bytes]:
    """The beginnings that more conversations share than a container holds; at most ``HEADS`` of each length.

    Copies of one conversation are not parted by any turn, so they stay in one
    container however many they are.  Each pass looks twice as many turns ahead
    as the one before.
    """
    n = paths.count()
    largest = max(CONTAINER, math.ceil(n / HEADS))
    latest = {b""} if n > largest else set()
    heads, depth, ahead = set(latest), 0, 1
    while latest:
        begun = paths.sparkSession.createDataFrame([(x,) for x in latest], "head binary")
        inside = paths.where(F.length("path") > depth * ID).join(
            F.broadcast(begun), _beginning(F.col("path"), F.lit(depth)) == F.col("head"), "left_semi"
        )
        deepest = F.least(F.lit(depth + ahead), (F.length("path") / ID).cast("int"))
        longer = inside.select(F.xxhash64("path").alias("whole"), "path", F.explode(F.sequence(F.lit(depth + 1), deepest)).alias("turns"))
        sizes = longer.groupBy(_beginning(F.col("path"), F.col("turns")).alias("head")).agg(
            F.count("*").alias("size"), (F.min("whole") < F.max("whole")).alias("differ")
        )
        found = {bytes(row["head"]) for row in sizes.where((F.col("size") > largest) & F.col("differ")).select("head").collect()}
        heads |= found
        depth += ahead
        ahead *= 2
        latest = {x for x in found if len(x) == depth * ID}
    return heads


def _with_heads(swept: DataFrame, columns: list[str], key: str) -> DataFrame:
    """All nodes, from the swept ones and what the containers tell about the heads above them."""
    tops = swept.where(F.col("kind") != NODE)
    length = (F.length("path") / ID).cast("int")
    is_end = F.col("kind") == ENDS
    # Each container counts for all heads it lies under; one of ended conversations also for its own.
    above = tops.select(
        "*", F.explode(F.sequence(F.lit(0), F.when(is_end, length).otherwise(length - 1))).alias("at")
    )
    heads = above.groupBy(_beginning(F.col("path"), F.col("at")).alias("head"), F.col("at").alias("depth")).agg(
        F.min(key).alias(key), F.sum("n_convs").alias("n_convs"),
        F.count_if(~is_end & (F.col("at") == length - 1)).alias("tops"),
        F.sum(F.when(is_end, 0).otherwise(F.col("n_leaves"))).alias("n_leaves"),
        F.sum(F.when(is_end, 0).otherwise(F.col("saved_tokens"))).alias("saved"),
        F.max(F.coalesce(F.get("characters", F.col("at") - 1), F.lit(0))).alias("last"),
        F.max(F.when(is_end & (F.col("at") == length), F.col("ends_sha256"))).alias("ends"),
    )
    heads = checkpointed(heads.withColumn("own", (F.col("n_convs") - 1) * F.col("last")))
    below = heads.select(
        "depth", "own", "head", F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("at")
    ).groupBy(_beginning(F.col("head"), F.col("at")).alias("head")).agg(
        F.sum("own").alias("own_below"), F.count_if(F.col("at") == F.col("depth") - 1).alias("heads")
    )
    whole = heads.join(below, "head").select(
        key, "depth", "n_convs", (F.col("tops") + F.col("heads")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved") + F.col("own_below")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"), F.col("head").alias("path"),
    )
    # At most HEADS for each turn that containers burst at.
    parents = F.broadcast(heads.select(F.col("head").alias("parent"), F.col(key).alias("parent_key")))
    unfinished = whole.unionByName(tops.where(~is_end).select(*whole.columns))
    parent = F.when(F.length("path") > 0, _beginning(F.col("path"), length - 1))
    placed = unfinished.withColumn("parent", parent).join(parents, "parent", "left")
    return swept.where(F.col("kind") == NODE).select(*columns).union(
        placed.withColumnRenamed("parent_key", f"parent_{key}").select(*columns)
    )


def conversation_trie(
    turns: DataFrame, key: str = "conv_id", position: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has a row for each turn.  A row whose ``position`` is NULL adds no
    turn but names its conversation, so one without turns is known too.  Turns
    are equal when role and text are; NULL is like an empty string.  Turns at
    equal positions come in an order that depends on their contents alone.
    Rows without a key are left out, and without conversations there are no
    nodes.

    Returns ``key`` (the smallest of the conversations that begin so), ``depth``
    (turns), ``parent_<key>`` (that of the beginning one turn shorter),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or
    below it), ``saved_tokens`` (code points that need no second computation
    where each node at or below is computed once) and ``ends_sha256`` (SHA-256
    of the keys of the conversations that end here, in order, with commas).

    A conversation is one row with 24 bytes for each turn; its texts are not moved.
    """
    said, who = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (text, role))
    turn = F.struct(
        F.col(position).alias("at"), F.md5(F.concat_ws(" ", F.length(who).cast("string"), who, said)).alias("id"),
        F.length(said).alias("characters"),
    )
    ordered = turns.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.sort_array(F.collect_list(F.when(F.col(position).isNotNull(), turn))).alias("turns")
    )
    paths = checkpointed(ordered.select(
        "key", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.characters").alias("characters")
    ))
    heads = turns.sparkSession.sparkContext.broadcast(_burst(paths))

    def contain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = heads.value
        for batch in batches:
            begins, are_heads = [], []
            for path in batch.column(1).to_pylist():
                size = 0
                while path[:size] in known and size < len(path):
                    size += ID
                begins.append(path[:size])
                are_heads.append(path[:size] in known)
            yield pa.RecordBatch.from_arrays(
                [pa.array(begins, pa.binary()), pa.array(are_heads, pa.bool_()), batch.column(1), batch.column(0), batch.column(2)],
                ["container", "is_head", "path", "key", "characters"],
            )

    kind = turns.schema[key].dataType.simpleString()
    contained = map_batches(
        paths.select("key", "path", "characters"), contain,
        f"container binary, is_head boolean, path binary, key {kind}, characters array<int>",
    )
    # The rows of one container begin alike, so in order of their paths they stay together.
    sorted_rows = contained.repartition("container", "is_head").sortWithinPartitions("path", "key")
    names = [key, "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", f"parent_{key}"]
    schema = (
        f"`{key}` {kind}, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        f"ends_sha256 string, `parent_{key}` {kind}, kind int, path binary, characters array<int>"
    )

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        types = [None, *[pa.int64()] * 5, pa.string(), None, pa.int32(), pa.binary(), pa.list_(pa.int32())]

        def table() -> pa.RecordBatch:
            columns = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)]
            # A column of NULLs alone has no type of its own.
            columns[7] = columns[7].cast(columns[0].type)
            return pa.RecordBatch.from_arrays(columns, [*names, "kind", "path", "characters"])

        for row in sweep(rows):
            found.append(row)
            if len(found) == 10_000:
                yield table()
                found = []
        if found:
            yield table()

    swept = map_batches(sorted_rows, nodes, schema)
    columns = [key, "depth", f"parent_{key}", *names[2:7]]
    if not heads.value:
        return swept.select(*columns)
    return _with_heads(checkpointed(swept), columns, key)
