"""Crash maps whose cells follow the data: cells above chance, and cells as small as crashes are dense."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadlake.operators.incidents import without_zero_position

# Sides of the adaptive grid's squares in micro-degrees: about 110 m to 115 km from south to north.
SMALLEST_SIDE, LARGEST_SIDE = 1024, 1048576


def chance_above(z: Column) -> Column:
    """The chance that a standard normal value is ``z`` or more.

    Near the middle by a power series, in the tails by a continued fraction,
    which keeps small chances exact to many digits.
    """
    height = F.exp(-z * z / 2) / F.lit(math.sqrt(2 * math.pi))
    size = F.abs(z)
    odd_terms = F.aggregate(
        F.sequence(F.lit(40), F.lit(1), F.lit(-1)), F.lit(1.0), lambda rest, k: 1 + z * z / (2 * k + 1) * rest
    )
    fraction = F.aggregate(F.sequence(F.lit(100), F.lit(1), F.lit(-1)), size, lambda rest, k: size + k / rest)
    tail = height / fraction
    return F.when(size < 2, 0.5 - height * z * odd_terms).when(z > 0, tail).otherwise(1 - tail)


def significant_hotspots(density: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Cells of :func:`incidents.incident_density` where crashes gather more than chance explains.

    Each cell is judged with its neighbours (Getis-Ord's statistic ``z``).  Of
    the cells called hotspots, a share of ``false_share`` at most is expected
    to be chance (Benjamini and Hochberg).  Their bound is the largest one
    that equals ``false_share`` times the share of cells within it; it is
    found from above by counting, so that no task has to rank all cells.
    Without spread between cells ``z`` is NULL and nothing is a hotspot.
    """
    density = density.select("cell_lat", "cell_lon", "crashes").checkpoint()
    n, mean, spread = density.agg(F.count(F.lit(1)), F.avg("crashes"), F.stddev_pop("crashes")).first()
    around = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("lat"), F.lit(j).alias("lon")) for i, j in around]))
    own = (F.col("step.lat") == 0) & (F.col("step.lon") == 0)
    local = density.withColumn("step", steps).groupBy(
        (F.col("cell_lat") + F.col("step.lat")).alias("cell_lat"), (F.col("cell_lon") + F.col("step.lon")).alias("cell_lon")
    ).agg(
        F.max(F.when(own, F.col("crashes"))).alias("crashes"),
        F.sum("crashes").alias("local_crashes"),
        F.count(F.lit(1)).alias("k"),
    ).where(F.col("crashes").isNotNull())
    k = F.col("k")
    divisor = F.lit(spread or 0.0) * F.sqrt((n * k - k * k) / F.lit(max(n - 1, 1)))
    z = F.when(divisor > 0, (F.col("local_crashes") - k * F.lit(mean or 0.0)) / divisor)
    scored = local.withColumn("z", z).withColumn("chance", chance_above(F.col("z"))).checkpoint()

    bound, found, before = false_share, n, None
    while found != before:
        before, found = found, scored.where(F.col("chance") <= bound).count()
        bound = false_share * found / max(n, 1)
    hotspot = F.coalesce(F.col("chance") <= bound, F.lit(False))
    return scored.select("cell_lat", "cell_lon", "crashes", "local_crashes", "z", hotspot.alias("hotspot"))


def adaptive_incident_grid(incidents: DataFrame, most_crashes: int = 100) -> DataFrame:
    """Crashes in squares that are split into four until each holds ``most_crashes`` at most.

    Crashes are first added up in the smallest squares, then these in the
    squares of every size around them.  A square is part of the map if it need
    not be split but the one around it must; the four squares of that one meet
    in a window, which adds up to its crashes.  ``south``, ``west`` and
    ``side`` are micro-degrees; only smallest squares can hold more crashes.
    """
    totals = [F.sum(column).alias(column) for column in ("crashes", "injured", "killed")]

    def edge(micro: Column, side: Column) -> Column:
        return F.floor(micro / side).cast("long") * side

    smallest = F.lit(SMALLEST_SIDE).cast("long")
    corners = [edge(F.round(F.col(c) * 1_000_000).cast("long"), smallest) for c in ("latitude", "longitude")]
    crashes = without_zero_position(incidents).groupBy(corners[0].alias("lat"), corners[1].alias("lon")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("persons_injured").alias("injured"),
        F.sum("persons_killed").alias("killed"),
    )
    sides = [SMALLEST_SIDE << i for i in range((LARGEST_SIDE // SMALLEST_SIDE).bit_length())]
    side = F.col("side")
    squares = crashes.withColumn("side", F.explode(F.array(*[F.lit(s).cast("long") for s in sides]))).groupBy(
        edge(F.col("lat"), side).alias("south"), edge(F.col("lon"), side).alias("west"), "side"
    ).agg(*totals)
    parent = Window.partitionBy("side", edge(F.col("south"), side * 2), edge(F.col("west"), side * 2))
    return squares.withColumn("around", F.sum("crashes").over(parent)).where(
        ((F.col("crashes") <= most_crashes) | (side == SMALLEST_SIDE))
        & ((F.col("around") > most_crashes) | (side == LARGEST_SIDE))
    ).drop("around")
