"""Crash analyses over the cleaned incidents and their daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadlake.functions.columns import crash_date_text_range, crash_day, crash_hour, month_label, precipitation_intensity
from roadlake.functions.geo import grid_cell
from roadlake.operators.datasets import PERIOD_2020, normalize_period
from roadlake.operators.quality import calendar


def without_zero_position(incidents: DataFrame) -> DataFrame:
    """Crashes except those placed at exactly (0, 0), a feed placeholder."""
    return incidents.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))


def with_cells(incidents: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    return incidents.withColumn("cell_lat", grid_cell("latitude", cell_deg)).withColumn(
        "cell_lon", grid_cell("longitude", cell_deg)
    )


def _casualties(prefix: str = "") -> list:
    return [
        F.count(F.lit(1)).alias("crashes"),
        F.sum("persons_injured").alias(f"{prefix}injured"),
        F.sum("persons_killed").alias(f"{prefix}killed"),
    ]


def incident_density(incidents: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Crashes, injured and killed per grid cell, leaving out (0, 0)."""
    cells = with_cells(without_zero_position(incidents), cell_deg)
    return cells.groupBy("cell_lat", "cell_lon").agg(*_casualties())


def incident_hotspots(density: DataFrame, k: int = 10) -> DataFrame:
    """The k cells with most crashes, ties by cell; a top-k, planned as one ordered take."""
    order = [F.col("crashes").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    top = density.orderBy(*order).limit(k)
    # Ranks are numbered over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "cell_lat",
        "cell_lon",
        "crashes",
        "injured",
        "killed",
    )


def borough_hotspots(incidents: DataFrame, k: int = 10, cell_deg: float = 0.01) -> DataFrame:
    """Per borough, the k cells with most crashes.

    Cells are counted per (borough, cell) first; the ranking window then sees
    one row per cell of a borough, a number bounded by the borough's area.
    """
    rows = with_cells(without_zero_position(incidents.where(F.col("borough").isNotNull())), cell_deg)
    cells = rows.groupBy("borough", "cell_lat", "cell_lon").agg(*_casualties())
    w = Window.partitionBy("borough").orderBy(F.col("crashes").desc(), "cell_lat", "cell_lon")
    ranked = cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("borough", "rank", "cell_lat", "cell_lon", "crashes", "injured", "killed")


def incidents_by_hour(incidents: DataFrame) -> DataFrame:
    """Crashes, injured and killed per hour of the unpadded crash time; unparsable times form a NULL row."""
    return incidents.withColumn("hour", crash_hour("crash_time")).groupBy("hour").agg(*_casualties())


def incidents_by_borough_month(incidents: DataFrame) -> DataFrame:
    """Crashes and casualties per borough (exact text, NULL its own group) and month."""
    return incidents.withColumn("month", month_label("date")).groupBy("borough", "month").agg(*_casualties())


def casualty_summary(incidents: DataFrame) -> DataFrame:
    """Per borough: crashes, injured, killed and injured per crash with a known count."""
    out = incidents.groupBy("borough").agg(*_casualties(), F.count("persons_injured").alias("__counted"))
    return out.select(
        "borough",
        "crashes",
        "injured",
        "killed",
        F.try_divide(F.col("injured").cast("double"), F.col("__counted").cast("double")).alias("injured_per_crash"),
    )


def rolling_incidents_7d(incidents_daily: DataFrame, period=PERIOD_2020, window_days: int = 7) -> DataFrame:
    """Trailing mean of daily crashes over each date and the previous days inside the period.

    Each day's total is fanned out to the ``window_days`` dates whose window
    holds it and summed per date, so no step needs all dates in one task.
    """
    start, end = normalize_period(period)
    spark = incidents_daily.sparkSession
    days = calendar(spark, period)
    totals = days.join(incidents_daily.select("date", "total_incidents"), "date", "left").select(
        "date", F.coalesce("total_incidents", F.lit(0)).cast("long").alias("total_incidents")
    )
    offsets = totals.select(
        "date", "total_incidents", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("k")
    )
    spread = offsets.select(
        F.date_add("date", F.col("k")).alias("date"), "k", F.col("total_incidents").alias("contrib")
    ).where(F.col("date") <= F.lit(end))
    # The day's own total is its offset 0, so no join back to the daily rows is needed.
    sums = spread.groupBy("date").agg(
        F.sum(F.when(F.col("k") == 0, F.col("contrib"))).alias("total_incidents"),
        F.sum("contrib").alias("window_sum"),
        F.count(F.lit(1)).alias("n"),
    )
    return sums.where(F.col("date") >= F.lit(start)).select(
        "date",
        F.col("total_incidents").cast("long").alias("total_incidents"),
        (F.col("window_sum").cast("double") / F.col("n").cast("double")).alias("avg_7d"),
        F.col("n").cast("int").alias("days_in_window"),
    )


def incident_rate_by_weather(incidents_daily: DataFrame, weather: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Average crashes per day for each precipitation class over every day of the period.

    A day without weather is 'unknown'; a day with several weather rows counts
    once in each distinct class they give.
    """
    days = calendar(incidents_daily.sparkSession, period)
    totals = days.join(incidents_daily.select("date", "total_incidents"), "date", "left")
    classes = weather.select("date", precipitation_intensity("precipitation_sum").alias("intensity")).distinct()
    classed = totals.join(classes, "date", "left").select(
        "date",
        F.coalesce("intensity", F.lit("unknown")).alias("intensity"),
        F.coalesce("total_incidents", F.lit(0)).alias("total_incidents"),
    )
    out = classed.groupBy("intensity").agg(
        F.count(F.lit(1)).alias("days"), F.sum("total_incidents").cast("long").alias("incidents")
    )
    return out.withColumn(
        "avg_incidents_per_day", F.try_divide(F.col("incidents").cast("double"), F.col("days").cast("double"))
    )


def incidents_by_weekday(incidents_daily: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Average city-wide crashes per day for each weekday over every day of the period.

    Days without crashes count as 0, so a weekday's average is not inflated by
    days that simply have no rows.  dow is 1 = Sunday .. 7 = Saturday.
    """
    from roadlake.functions.columns import day_of_week, weekday_name

    days = calendar(incidents_daily.sparkSession, period)
    totals = days.join(incidents_daily, "date", "left").select(
        day_of_week("date").alias("dow"),
        F.coalesce("total_incidents", F.lit(0)).alias("crashes"),
        F.coalesce("total_injured", F.lit(0)).alias("injured"),
        F.coalesce("total_killed", F.lit(0)).alias("killed"),
    )
    out = totals.groupBy("dow").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("crashes").cast("long").alias("incidents"),
        F.sum("injured").cast("long").alias("injured"),
        F.sum("killed").cast("long").alias("killed"),
    )
    return out.select(
        "dow",
        weekday_name("dow").alias("dow_name"),
        "days",
        "incidents",
        "injured",
        "killed",
        (F.col("incidents").cast("double") / F.col("days").cast("double")).alias("avg_incidents_per_day"),
    )


def hourly_incident_ratio(by_hour_incidents: DataFrame, by_hour_volume: DataFrame) -> DataFrame:
    """Crashes per hour of the day (0..23) against counted volume in that hour, per million vehicles."""
    inc = by_hour_incidents.where(F.col("hour").between(0, 23)).select(
        F.col("hour").cast("int").alias("hour"), "crashes"
    )
    vol = by_hour_volume.where(F.col("hours").between(0, 23)).select(
        F.col("hours").cast("int").alias("hour"), "total_volume"
    )
    both = inc.join(vol, "hour", "full_outer")
    return both.select(
        "hour",
        F.coalesce("crashes", F.lit(0)).cast("long").alias("crashes"),
        "total_volume",
        F.when(
            F.col("total_volume") != 0,
            F.coalesce("crashes", F.lit(0)).cast("double") * 1_000_000.0 / F.col("total_volume").cast("double"),
        ).alias("crashes_per_million"),
    )


def crash_causes(collisions: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Crashes and casualties for each contributing factor, whatever its case or surrounding white space.

    Reports that differ only in their collision_id are one crash.  A crash
    counts once for each of its different factors; those without any form a
    row with a NULL cause.
    """
    start, end = normalize_period(period)
    in_period = crash_date_text_range("crash_date", start, end) & crash_day("crash_date").between(start, end)
    crashes = collisions.where(in_period).drop("collision_id").distinct()
    factors = [
        F.lower(F.btrim(F.col(f"contributing_factor_vehicle_{vehicle}"), F.lit(" \t\n\x0b\x0c\r"))) for vehicle in (1, 2)
    ]
    causes = F.array_distinct(F.filter(F.array(*factors), lambda factor: factor != ""))
    return crashes.select(
        F.explode_outer(causes).alias("cause"),
        F.col("number_of_persons_injured").alias("persons_injured"),
        F.col("number_of_persons_killed").alias("persons_killed"),
    ).groupBy("cause").agg(*_casualties())


def crash_cluster_trend(incidents: DataFrame, areas: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Crashes of each hotspot area in every month of the period, and their change from the month before.

    ``areas`` names the area of each busy cell.  Crashes are counted per cell
    and month before they meet their area.
    """
    start, end = normalize_period(period)
    cell, area = ["cell_lat", "cell_lon"], ["area_lat", "area_lon"]
    month = F.trunc("date", "month").alias("month")
    by_cell = with_cells(without_zero_position(incidents)).groupBy(*cell, month).agg(F.count("*").alias("crashes"))
    by_month = by_cell.join(areas.select(*cell, *area), cell).groupBy(*area, "month").agg(F.sum("crashes").alias("crashes"))
    counts = by_month.groupBy(*area).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "crashes"))).alias("counts")
    )
    first = F.lit(start.replace(day=1))
    months = F.sequence(first, F.lit(end), F.expr("INTERVAL 1 MONTH"))
    every = counts.select(*area, "counts", F.explode(months).alias("month"))

    def crashes_in(day):
        return F.coalesce(F.try_element_at("counts", day), F.lit(0))

    before = F.when(F.col("month") > first, crashes_in(F.add_months("month", -1)))
    change = crashes_in(F.col("month")) - before
    return every.select(
        *area, month_label("month").alias("month"), crashes_in(F.col("month")).alias("crashes"),
        change.alias("change"), F.try_divide(100.0 * change, before).alias("change_pct"),
    )
