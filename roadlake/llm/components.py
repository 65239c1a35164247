"""Connected components of a graph, distributed over its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``, of one type that has an order).

    Every node takes the smallest label among its neighbours and then the
    label of that label, so the distance to the smallest node is about halved
    in each turn.  It ends when no label changes.  Labels stay in the shared
    folder; nothing is collected but the number of changes.
    """
    there_and_back = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.select(there_and_back.alias("link")).select("link.*").distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")
    ))
    while True:
        named = labels.select(F.col("node").alias("b"), "component")
        lowest = both.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("low"))
        lower = labels.join(lowest, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "low").alias("component")
        )
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        following = stored(
            lower.join(far, "component").select("node", "before", F.least("component", "far").alias("component"))
        )
        changed = following.where(F.col("before") != F.col("component")).limit(1).count()
        labels = following.select("node", "component")
        if not changed:
            return labels


def spanning_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node of the component of each of ``nodes`` nodes, numbered from 0, linked by ``a`` and ``b``."""
    roots = np.arange(nodes)
    while len(a):
        low = np.minimum(roots[a], roots[b])
        after = roots.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == roots).all():
            break
        roots = after
    return roots
