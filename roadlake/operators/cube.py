"""A small summary of the fact from which a dashboard answers its slicers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.columns import area_class, month_label, precipitation_intensity
from roadlake.functions.geo import grid_cell

SLICERS = ["month", "hours", "intensity", "area_class", "cell_lat", "cell_lon"]


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """One row for each month, hour, weather class, area class and map cell of the fact.

    Volumes and counted hours add up over rows.  Days do not, since many rows
    share them, so each row lists its own with their crashes: a month's at most.
    """
    rows = fact.select(
        month_label("date").alias("month"), "hours", precipitation_intensity("precipitation_sum").alias("intensity"),
        area_class("rural_urban").alias("area_class"), grid_cell("latitude").alias("cell_lat"),
        grid_cell("longitude").alias("cell_lon"), "date", "veh_count", "total_incidents",
    )
    # By day first, so that a task keeps one row for each and not its station-hours.
    by_day = rows.groupBy(*SLICERS, "date").agg(
        F.sum("veh_count").alias("volume"), F.count("veh_count").alias("counted"),
        F.coalesce(F.max("total_incidents"), F.lit(0)).alias("incidents"),
    )
    day = F.when(F.col("date").isNotNull(), F.struct("date", "incidents"))
    cube = by_day.groupBy(*SLICERS).agg(
        F.sum("volume").alias("total_volume"), F.sum("counted").alias("counted_hours"),
        F.sort_array(F.collect_list(day)).alias("days"),
    )
    return cube.select(
        *SLICERS, "total_volume", "counted_hours", F.col("days.date").alias("dates"), F.col("days.incidents").alias("date_incidents")
    )


def slice_cube(cube: DataFrame, **chosen: Collection | None) -> DataFrame:
    """The headline measures of the fact rows behind a choice of the cube's rows.

    Each argument names a slicer and the values to keep, e.g.
    ``slice_cube(cube, month=["2020-03"], hours=range(7, 10))``; None among
    them keeps rows without a value.
    """
    for slicer, values in chosen.items():
        if slicer not in SLICERS:
            raise ValueError(f"unknown slicer {slicer!r}; expected one of {SLICERS}")
        if values is not None:
            known = F.coalesce(F.col(slicer).isin([v for v in values if v is not None]), F.lit(False))
            cube = cube.where(known | F.col(slicer).isNull() if None in values else known)
    days = cube.select(
        "total_volume", "counted_hours", F.posexplode_outer(F.arrays_zip("dates", "date_incidents")).alias("at", "day")
    )
    # A row's volume counts with the first of its days.
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    by_date = days.groupBy("day.dates").agg(
        F.sum(F.when(first, F.col("total_volume"))).alias("volume"), F.sum(F.when(first, F.col("counted_hours"))).alias("counted"),
        F.max("day.date_incidents").alias("incidents"),
    )
    volume, n = F.sum("volume"), F.count("dates")
    return by_date.agg(
        volume.alias("total_volume"), n.alias("days"), F.try_divide(volume, n).alias("avg_daily_volume"),
        F.try_divide(volume, F.sum("counted")).alias("avg_hourly_volume"),
        F.try_divide(F.coalesce(F.sum("incidents"), F.lit(0)), n).alias("avg_incidents_per_day"),
    )
