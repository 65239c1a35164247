"""Mixing sources of documents to target weights.

Each document gets a hash-random key.  Within its source, documents stand in
the order of these keys, and the running sum of their sizes tells where the
source's budget ends: the document there is taken in part, so that the budget
is met exactly.  A budget above the source's size takes every document again.

The running sums are distributed: the keys are cut into ranges, the totals of
the ranges give each range its start, and only the documents of one range are
summed one after another.  A source of any size is thus spread over all ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.text import WORD, word_count

RANGE_BITS = 12
# The two columns by which NULL sources form a group like any other.
SOURCE = ["no_source", "source"]


def _targets(sizes: DataFrame, weights: Sequence[int], share: float, max_repeats: float) -> DataFrame:
    """``target`` of each source: its weight's part of ``share`` of all sizes, at most ``max_repeats`` its size.

    What a capped source can't take goes to the others by weight.  That ends
    with one level for all others: going through the sources from the lowest
    cap per weight, it is the first level that does not reach the next cap.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(*SOURCE)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.lit(max_repeats) * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), *SOURCE)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.lit(share) * F.sum("source_size").over(everything)
    left = wanted - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = caps.withColumn("level", left / weights_left)
    open_level = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))
    all_by_cap = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(open_level, ignorenulls=True).over(all_by_cap)
    return levels.select(
        *SOURCE, "source_size", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Sequence[int],
    share: float = 1.5,
    max_repeats: float = 2.0,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """How much of each document a mix of the sources takes.

    Sources in code-point order, NULL last, get ``weights`` in turn and share
    ``share`` times the sum of all sizes; none takes more than ``max_repeats``
    times its own size.  Returns ``doc`` (a struct of all columns of
    ``docs``), ``size``, ``source_size``, ``target`` and ``taken``.  The same
    documents give the same mix in every run.  Repeated rows are documents of
    their own; documents without words have size 0 and nothing taken.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source).isNull().alias("no_source"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("random"),
        F.col(key).alias("key"),
    ).withColumn("range", F.shiftright("random", 64 - RANGE_BITS))

    ranges = rows.groupBy(*SOURCE, "range").agg(F.sum("size").alias("range_size"))
    targets = _targets(ranges.groupBy(*SOURCE).agg(F.sum("range_size").alias("source_size")), weights, share, max_repeats)
    earlier = Window.partitionBy(*SOURCE).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).join(targets, SOURCE)

    in_range = Window.partitionBy(*SOURCE, "range").orderBy("random", "key", "size")
    before = F.col("start") + F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("long")
    whole_source = F.nullif(F.col("source_size"), F.lit(0))
    rest = budget % whole_source - F.col("before")
    taken = F.floor(budget / whole_source) * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return (
        rows.join(starts.drop("range_size"), [*SOURCE, "range"])
        .withColumn("before", before)
        .select("doc", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[int], text: str = "text", **options) -> DataFrame:
    """The documents of a mix, with the columns of ``docs``; sizes are counted in words.

    A document taken twice stands there twice, and one taken in part ends after
    the words taken.  See :func:`plan_mix` for ``options`` and odd rows.
    """
    plan = plan_mix(docs, word_count(F.col(text)), weights, **options)
    size = F.nullif(F.col("size"), F.lit(0))
    whole = F.array_repeat(F.lit(-1), F.floor(F.col("taken") / size).cast("int"))
    part = F.filter(F.array((F.col("taken") % size).cast("int")), lambda words: words > 0)
    copies = plan.where(F.col("taken") > 0).select("doc", F.explode(F.concat(whole, part)).alias("words"))
    spaced_words = F.regexp_extract_all(F.col("doc")[text], F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(spaced_words, 1, F.col("words")), "")
    new_text = F.when(F.col("words") < 0, F.col("doc")[text]).otherwise(cut)
    return copies.select(F.col("doc").withField(text, new_text).alias("doc")).select("doc.*")
