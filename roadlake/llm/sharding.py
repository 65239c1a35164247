"""Shards of nearly equal size that never split a group of equal texts.

Texts are ordered by hash.  The leading bits of the hash cut this order into a
fixed number of atomic groups, each holding all copies of its texts.  The
sizes of the groups are all that the search for the shard boundaries needs:
it finds the smallest capacity with which consecutive groups fill no more than
the wanted number of shards, and cuts where that filling does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 65,536 atomic groups: a small summary for a corpus of any size, and at 16 shards a step of 1/4096 of a shard.
GROUP_BITS = 16
# Parts by which the rows of one group are numbered, so that a text with very many copies is not one task's work.
PARTS = 64


def _fill(sizes: Column, capacity: Column) -> Column:
    """Greedy filling of shards with consecutive groups: the first group of each further shard."""

    def add(state: Column, group: Column) -> Column:
        fits = state["used"] + group["size"] <= capacity
        return F.when(
            fits, F.struct((state["used"] + group["size"]).alias("used"), state["cuts"].alias("cuts"))
        ).otherwise(
            F.struct(group["size"].alias("used"), F.concat(state["cuts"], F.array(group["group"])).alias("cuts"))
        )

    start = F.struct(F.lit(0).cast("long").alias("used"), F.array().cast("array<int>").alias("cuts"))
    return F.aggregate(sizes, start, add)["cuts"]


def shard_cuts(group_sizes: DataFrame, shards: int) -> list[int]:
    """Groups at which a new shard starts, for the smallest capacity that needs at most ``shards`` shards.

    ``group_sizes`` has ``group`` (int, the order) and ``size`` (long), at most
    ``2 ** GROUP_BITS`` rows.
    """
    summary = group_sizes.agg(
        F.sort_array(F.collect_list(F.struct("group", "size"))).alias("sizes"),
        F.max("size").alias("largest"),
        F.sum("size").alias("total"),
    ).where(F.col("total").isNotNull())
    # The capacity lies between an even share (or the largest group) and that plus the largest group.
    least = F.greatest("largest", F.ceil(F.col("total") / shards))
    bounds = F.struct(least.alias("low"), (least + F.col("largest")).alias("high"))
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.col("largest") + 1)).cast("int"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2)
        enough = F.size(_fill(F.col("sizes"), middle)) < shards
        return F.when(enough, F.struct(state["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct(F.least(middle + 1, state["high"]).alias("low"), state["high"].alias("high"))
        )

    searched = summary.select(F.aggregate(steps, bounds, halve)["high"].alias("capacity")).first()
    if searched is None:
        return []
    return list(summary.select(_fill(F.col("sizes"), F.lit(searched["capacity"])).alias("cuts")).first()["cuts"])


def assign_shards(
    docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id", keep: list[str] | None = None
) -> DataFrame:
    """Shard and place of every row of ``docs``; equal texts share a shard.

    Returns ``doc`` (a struct of the columns named in ``keep``, all by
    default), ``size`` (UTF-8 bytes of the text plus 1, NULL counting as no
    bytes), ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the
    shard, gapless from 0).  The shards' sizes are as equal as consecutive
    groups of texts allow; a text whose copies outweigh a shard has one alone.
    Repeated rows get slots of their own.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    text_hash = F.xxhash64(content)
    rows = docs.select(
        F.struct(*(docs.columns if keep is None else keep)).alias("doc"),
        (F.length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        (F.shiftrightunsigned(text_hash, 64 - GROUP_BITS)).cast("int").alias("group"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(PARTS)).alias("part"),
        F.col(key).alias("key"),
    )
    cuts = shard_cuts(rows.groupBy("group").agg(F.sum("size").alias("size")), shards)
    first_groups = F.array(*map(F.lit, cuts)).cast("array<int>")
    shard = F.size(F.filter(first_groups, lambda cut: cut <= F.col("group")))

    parts = rows.groupBy("group", "part").agg(F.count("*").alias("rows")).withColumn("shard", shard)
    earlier = Window.partitionBy("shard").orderBy("group", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "group", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy("text_crc32", "key")) - 1
    return rows.join(starts, ["group", "part"]).select(
        "doc", "size", "text_crc32", "shard", (F.col("start") + place).cast("long").alias("slot")
    )
