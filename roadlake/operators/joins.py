"""Lookup joins with size-checked broadcasts, and a salted join for hot keys beyond the bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side that is ever shipped whole to every task, in rows and in estimated bytes.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Estimated in-memory bytes per value of a type (strings and nested values are guesses).
_TYPE_BYTES = {"long": 8, "double": 8, "timestamp": 8, "int": 4, "float": 4, "date": 4, "boolean": 1}


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes of one row of ``df`` from its schema."""
    return sum(_TYPE_BYTES.get(f.dataType.simpleString(), 32) for f in df.schema.fields) + 16

# A key holding at least this share of the large side's rows is hot and gets salted.
HOT_KEY_SHARE = 0.01
SALTS = 32


def fits_broadcast(df: DataFrame, max_rows: int | None = None, known_max_rows: int | None = None) -> bool:
    """Whether a lookup side is proven small enough to broadcast.

    ``known_max_rows`` is a bound that holds by construction (e.g. one row per
    day of a period) and costs nothing to check; without it the rows are
    counted, one small job on the lookup side.  Both the rows and their
    estimated bytes must stay within the bounds.
    """
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    rows = known_max_rows if known_max_rows is not None else df.count()
    return rows <= limit and rows * row_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_small(df: DataFrame, max_rows: int | None = None, known_max_rows: int | None = None) -> DataFrame:
    """Mark a lookup side for broadcast only when its size is proven small; otherwise leave it unmarked,
    so the join is planned as a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, known_max_rows) else df


def hot_keys(big: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding at least ``share`` of ``big``'s rows: at most 1/share values, counted exactly."""
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    return [r[0] for r in counts.where(F.col("n") >= F.lit(share * total)).select(key).collect()]


def salted_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left", salts: int = SALTS,
                share: float = HOT_KEY_SHARE) -> DataFrame:
    """Equi-join on ``key`` that spreads each hot key of ``big`` over ``salts`` tasks.

    Rows of a hot key get a salt from a hash of the row; the lookup rows of
    that key are repeated once per salt, so every big row still meets each of
    its lookup rows exactly once.  Only hot keys are repeated, at most
    1/share keys times ``salts`` copies of their lookup rows.
    """
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(lookup, on=key, how=how)
    is_hot = F.col(key).isin(hot)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    big_s = big.withColumn("__salt", F.when(is_hot, salt).otherwise(F.lit(0).cast("long")))
    copies = F.when(is_hot, F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    lookup_s = lookup.withColumn("__salt", F.explode(copies))
    return big_s.join(lookup_s, on=[key, "__salt"], how=how).drop("__salt")


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                known_max_rows: int | None = None) -> DataFrame:
    """Join a lookup to a large table on one key, choosing the strategy by the lookup's proven size.

    Small lookups are broadcast.  Larger ones are shuffle-joined; when the
    session splits skewed partitions at run time (adaptive execution with
    skew-join handling) that is left to Spark, otherwise hot keys are salted.
    """
    if fits_broadcast(lookup, known_max_rows=known_max_rows):
        return big.join(F.broadcast(lookup), on=key, how=how)
    conf = big.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    skew = conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    if adaptive and skew:
        return big.join(lookup, on=key, how=how)
    return salted_join(big, lookup, key, how)
