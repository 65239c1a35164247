"""Approximate aggregates: distinct stations, volume quantiles, heavy-hitter crash cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_stations_per_day(traffic: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of reporting stations per date (relative error well inside 5%)."""
    return (
        traffic.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations"))
    )


def approx_volume_quantiles(traffic: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of station-hour volume per hour from mergeable quantile sketches.

    The rank error is about 1/accuracy, far inside one percent; each task
    builds a sketch per hour and only sketches are shuffled.
    """
    rows = traffic.where(F.col("hours").isNotNull() & F.col("veh_count").isNotNull())
    q = F.percentile_approx("veh_count", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("hours").agg(q.alias("q")).select(
        "hours",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_hotspot_heavy_hitters(density: DataFrame, share: float = 0.01) -> DataFrame:
    """Cells holding at least ``share`` of all crashes.

    The cell counts come from a partial-then-final aggregate, so they are
    exact and meet any approximation bound.  The crash total is one scalar
    aggregate brought to the driver, then applied as a literal threshold.
    """
    n = density.agg(F.sum("crashes")).first()[0] or 0
    return density.where(F.col("crashes") >= F.lit(share * n)).select(
        "cell_lat", "cell_lon", F.col("crashes").cast("double").alias("approx_crashes")
    )
