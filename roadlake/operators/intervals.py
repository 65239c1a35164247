"""Error ranges of averages over days, by drawing the days again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadlake.functions.columns import snow_class
from roadlake.operators.joins import broadcast_small
from roadlake.operators.measures import daily_rollup


def measure_intervals(fact: DataFrame, redraws: int = 2000) -> DataFrame:
    """The dashboard's averages on snow days, other days and all days, each with the range of its middle 95%.

    A redraw takes as many of a class's dates as it has, at random and with
    repetition.  A hash of the redraw and the place picks the date, so the
    same rows give the same ranges in any order.  The fact is reduced to one
    row per class and date first; the work after that grows with the number
    of dates only.  Rows without a date are left out.
    """
    classed = fact.where(F.col("date").isNotNull()).withColumn("snow_class", snow_class("snowfall_sum"))
    by_class = daily_rollup(classed, ["snow_class"]).drop("day_rows").checkpoint()
    every_day = by_class.groupBy(F.lit("all").alias("snow_class"), "date").agg(
        F.sum("day_volume").alias("day_volume"),
        F.sum("day_counted_rows").alias("day_counted_rows"),
        F.max("day_incidents").alias("day_incidents"),
    )
    a_class = Window.partitionBy("snow_class")
    days = by_class.unionByName(every_day).select(
        "snow_class",
        (F.row_number().over(a_class.orderBy("date")) - 1).cast("long").alias("place"),
        F.count(F.lit(1)).over(a_class).alias("days"),
        "day_volume", "day_counted_rows", "day_incidents",
    ).checkpoint()

    # Redraw 0 takes every date once and so gives the measures themselves.
    draw = F.col("redraw")
    picked = days.select("snow_class", "days", "place", F.explode(F.sequence(F.lit(0), F.lit(redraws))).alias("redraw"))
    picked = picked.withColumn(
        "place", F.when(draw == 0, F.col("place")).otherwise(F.pmod(F.xxhash64("redraw", "place"), F.col("days")))
    )
    drawn = picked.join(broadcast_small(days.drop("days")), ["snow_class", "place"]).groupBy(
        "snow_class", "days", "redraw"
    ).agg(
        F.sum("day_volume").cast("double").alias("volume"),
        F.sum("day_counted_rows").alias("counted"),
        F.sum(F.coalesce("day_incidents", F.lit(0))).alias("incidents"),
    )
    values = {
        "avg_daily_volume": F.col("volume") / F.col("days"),
        "avg_hourly_volume": F.try_divide("volume", "counted"),
        "avg_incidents_per_day": F.col("incidents") / F.col("days"),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in values.items()])
    measured = drawn.select("snow_class", "days", "redraw", F.inline(pairs)).withColumn(
        "redrawn", F.when(draw > 0, F.col("value"))
    )
    ranges = measured.groupBy("snow_class", "measure", "days").agg(
        F.max(F.when(draw == 0, F.col("value"))).alias("value"),
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY redrawn)").alias("low"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY redrawn)").alias("high"),
    )
    return ranges.select("snow_class", "measure", "days", "value", "low", "high")
