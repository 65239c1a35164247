"""Engineered features: calendar, snow days, precipitation classes, daily station volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.columns import day_of_week, day_of_week_name, precipitation_intensity, snow_day


def calendar_features(traffic: DataFrame) -> DataFrame:
    """Adds dow (1 = Sunday) and dow_name derived from date; the feed's weekday columns pass through."""
    return traffic.withColumn("dow", day_of_week("date")).withColumn("dow_name", day_of_week_name("date"))


def snow_day_flag(weather: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Every weather row with snow_day = snowfall_sum > threshold (NULL without a value)."""
    return weather.select("date", "snowfall_sum", snow_day("snowfall_sum", threshold).alias("snow_day"))


def precipitation_classes(weather: DataFrame) -> DataFrame:
    """Every weather row with its precipitation class."""
    return weather.select(
        "date", "precipitation_sum", precipitation_intensity("precipitation_sum").alias("intensity")
    )


def daily_station_volume(traffic: DataFrame) -> DataFrame:
    """Per non-NULL station and date: summed volume and the distinct non-NULL hours reported."""
    rows = traffic.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("station_id", "date").agg(
        F.sum("veh_count").alias("daily_volume"),
        F.count_distinct("hours").alias("hours_reported"),
    )
