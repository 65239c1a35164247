"""The dashboard's measures over the station-hour fact.

Daily incident totals repeat on every station-hour of their date, so every
measure first reduces the fact to one row per (group, date): the date's
volume, rows, non-NULL counts and its incident total taken once.  The second
aggregate then adds dates.  Both aggregates are partial per task before their
shuffle, so a hot group (one class holding most rows) costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.columns import (
    area_class,
    day_of_week,
    weekday_name,
    month_label,
    precipitation_intensity,
    snow_class,
    temperature_band,
)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def daily_rollup(fact: DataFrame, by: list) -> DataFrame:
    """Fact reduced to one row per (*by, date) with the date's incident total taken once."""
    return fact.groupBy(*by, "date").agg(
        F.sum("veh_count").alias("day_volume"),
        F.count(F.lit(1)).alias("day_rows"),
        F.count("veh_count").alias("day_counted_rows"),
        F.max("total_incidents").alias("day_incidents"),
    )


def measures(fact: DataFrame, by: list | tuple = (), with_incidents: bool = True) -> DataFrame:
    """Headline measures per group ``by`` (column names of ``fact``).

    Output: the group columns, station_hours, total_volume, days,
    avg_daily_volume, avg_hourly_volume and, with incidents, incidents and
    avg_incidents_per_day.  days counts distinct non-NULL dates; an hourly
    average divides by rows with a counted volume; a missing daily incident
    total counts as 0; divisions by zero give NULL.
    """
    by = list(by)
    daily = daily_rollup(fact, by)
    aggs = [
        F.sum("day_rows").alias("station_hours"),
        F.sum("day_volume").alias("total_volume"),
        F.count("date").alias("days"),
        F.sum("day_counted_rows").alias("counted_rows"),
    ]
    if with_incidents:
        aggs.append(F.sum(F.when(F.col("date").isNotNull(), F.coalesce("day_incidents", F.lit(0)))).alias("incidents"))
    out = daily.groupBy(*by).agg(*aggs)
    out = out.withColumn("avg_daily_volume", _ratio(F.col("total_volume"), F.col("days"))).withColumn(
        "avg_hourly_volume", _ratio(F.col("total_volume"), F.col("counted_rows"))
    )
    if with_incidents:
        out = out.withColumn("incidents", F.coalesce("incidents", F.lit(0)).cast("long")).withColumn(
            "avg_incidents_per_day", _ratio(F.col("incidents"), F.col("days"))
        )
    return out.drop("counted_rows")


HEADLINE = ["total_volume", "days", "avg_daily_volume", "avg_hourly_volume", "avg_incidents_per_day"]
TRAFFIC_MEASURES = ["total_volume", "days", "avg_daily_volume", "avg_hourly_volume"]


def total_volume(fact: DataFrame) -> DataFrame:
    """Sum of veh_count over all fact rows; rows repeated by the joins count each time."""
    return fact.agg(F.sum("veh_count").alias("total_volume"))


def days_analyzed(fact: DataFrame) -> DataFrame:
    """Number of distinct non-NULL dates in the fact."""
    return fact.agg(F.count_distinct("date").alias("days"))


def avg_daily_volume(fact: DataFrame) -> DataFrame:
    """Average volume per day and per station-day (the latter does not grow with stations)."""
    station_days = fact.groupBy("station_id", "date").agg(F.sum("veh_count").alias("v"))
    pair = F.col("station_id").isNotNull() & F.col("date").isNotNull()
    totals = station_days.agg(
        F.sum("v").alias("v"),
        F.count_distinct("date").alias("d"),
        F.count(F.when(pair, F.lit(1))).alias("p"),
    )
    return totals.select(
        _ratio(F.col("v"), F.col("d")).alias("avg_daily_volume"),
        _ratio(F.col("v"), F.col("p")).alias("avg_station_day_volume"),
    )


def avg_hourly_volume(fact: DataFrame) -> DataFrame:
    """Mean veh_count per fact row with a counted volume."""
    return fact.agg(_ratio(F.sum("veh_count"), F.count("veh_count")).alias("avg_hourly_volume"))


def avg_incidents_per_day(fact: DataFrame) -> DataFrame:
    """Each date's incident total once (NULL as 0), summed and divided by the dates."""
    return measures(fact).select("avg_incidents_per_day")


def headline_measures(fact: DataFrame) -> DataFrame:
    """The five headline measures in one row."""
    return measures(fact).select(*HEADLINE)


def volume_by_hour(fact: DataFrame) -> DataFrame:
    """Traffic measures per hour of the day; NULL hours form their own row."""
    return measures(fact, ["hours"], with_incidents=False).select("hours", "station_hours", *TRAFFIC_MEASURES)


def volume_by_weekday(fact: DataFrame) -> DataFrame:
    """Traffic and incident measures per weekday derived from the date (1 = Sunday)."""
    out = measures(fact.withColumn("dow", day_of_week("date")), ["dow"])
    return out.select("dow", weekday_name("dow").alias("dow_name"), *HEADLINE)


def volume_by_weather(fact: DataFrame) -> DataFrame:
    """Traffic and incident measures per precipitation class of the day."""
    out = measures(fact.withColumn("intensity", precipitation_intensity("precipitation_sum")), ["intensity"])
    return out.select("intensity", *HEADLINE)


def snow_comparison(fact: DataFrame) -> DataFrame:
    """Traffic and crashes on snow days, days without snow and days without weather."""
    out = measures(fact.withColumn("snow_class", snow_class("snowfall_sum")), ["snow_class"])
    return out.select(
        "snow_class",
        "days",
        "station_hours",
        "total_volume",
        "incidents",
        "avg_daily_volume",
        "avg_hourly_volume",
        "avg_incidents_per_day",
    )


def volume_by_temperature_band(fact: DataFrame, width: int = 5) -> DataFrame:
    """Traffic and incident measures per band of the day's mean temperature (``width`` °C).

    band_low is the band's lower bound; NULL collects station-hours without
    weather.  Each date's incidents count once per band it appears in.
    """
    out = measures(fact.withColumn("band_low", temperature_band("temperature_2m_mean", width)), ["band_low"])
    return out.select("band_low", "station_hours", *HEADLINE)


def volume_by_area_class(fact: DataFrame) -> DataFrame:
    """Traffic measures for urban, rural and unknown stations.

    One pass over the fact: it is first reduced to station-days per class,
    and the distinct stations and dates are counted over those rows.
    """
    classed = fact.withColumn("area_class", area_class("rural_urban"))
    station_days = classed.groupBy("area_class", "station_id", "date").agg(
        F.sum("veh_count").alias("v"), F.count(F.lit(1)).alias("n"), F.count("veh_count").alias("nc")
    )
    out = station_days.groupBy("area_class").agg(
        F.count_distinct("station_id").alias("stations"),
        F.sum("n").cast("long").alias("station_hours"),
        F.sum("v").alias("total_volume"),
        F.count_distinct("date").alias("days"),
        F.sum("nc").alias("counted_rows"),
    )
    return out.select(
        "area_class",
        "stations",
        "station_hours",
        "total_volume",
        "days",
        _ratio(F.col("total_volume"), F.col("counted_rows")).alias("avg_hourly_volume"),
        _ratio(F.col("total_volume"), F.col("days")).alias("avg_daily_volume"),
    )


def station_volume_map(fact: DataFrame) -> DataFrame:
    """Traffic measures per station and position, the table behind the volume map."""
    out = measures(fact, ["station_id", "latitude", "longitude"], with_incidents=False)
    return out.select("station_id", "latitude", "longitude", "station_hours", *TRAFFIC_MEASURES)


def volume_by_month(fact: DataFrame) -> DataFrame:
    """Traffic and incident measures per calendar month ``YYYY-MM``."""
    out = measures(fact.withColumn("month_label", month_label("date")), ["month_label"])
    return out.select(F.col("month_label").alias("month"), *HEADLINE)


def weekday_hour_heatmap(fact: DataFrame) -> DataFrame:
    """Volume per weekday and hour of the day, rows with a date and hour only."""
    rows = fact.where(F.col("date").isNotNull() & F.col("hours").isNotNull()).withColumn("dow", day_of_week("date"))
    out = measures(rows, ["dow", "hours"], with_incidents=False)
    return out.select("dow", "hours", "total_volume", "days", "avg_hourly_volume", "avg_daily_volume")


def slice_fact(
    fact: DataFrame,
    dates=("2020-03-01", "2020-05-31"),
    hours=(7, 9),
    intensities=("none", "light"),
    lat_range=(40.4, 41.0),
    lon_range=(-74.3, -73.6),
) -> DataFrame:
    """Headline measures over the rows a dashboard's slicers keep; every bound included, NULL fails.

    Each slicer is an optional predicate applied before any measure; ``None``
    switches it off.  Plain comparisons on fact columns reach the Parquet scan.
    """
    cond = F.lit(True)
    if dates is not None:
        cond = cond & F.col("date").between(F.lit(dates[0]).cast("date"), F.lit(dates[1]).cast("date"))
    if hours is not None:
        cond = cond & F.col("hours").between(hours[0], hours[1])
    if intensities is not None:
        cond = cond & precipitation_intensity("precipitation_sum").isin(list(intensities))
    if lat_range is not None:
        cond = cond & F.col("latitude").between(lat_range[0], lat_range[1])
    if lon_range is not None:
        cond = cond & F.col("longitude").between(lon_range[0], lon_range[1])
    return headline_measures(fact.where(cond))


def segment_measures(fact: DataFrame) -> DataFrame:
    """Headline measures for each (area class, weather class), the subtotals and the grand total.

    Grouping sets run over the per-date rollup, with the date in every set, so
    a date's incidents count once within each output row, never once per
    subgroup.  level: 0 both classes, 1 area only, 2 weather only, 3 total.
    """
    classed = fact.withColumn("area_class", area_class("rural_urban")).withColumn(
        "intensity", precipitation_intensity("precipitation_sum")
    )
    daily = daily_rollup(classed, ["area_class", "intensity"])
    a, w, d = F.col("area_class"), F.col("intensity"), F.col("date")
    sets = daily.groupingSets([[a, w, d], [a, d], [w, d], [d]], a, w, d).agg(
        F.grouping_id().alias("gid"),
        F.sum("day_volume").alias("day_volume"),
        F.sum("day_counted_rows").alias("day_counted_rows"),
        F.max("day_incidents").alias("day_incidents"),
    )
    # A row without values for the grand total, which a fact without rows has too.
    nothing = [F.lit(6 if name == "gid" else None).cast(kind).alias(name) for name, kind in sets.dtypes]
    total = sets.sparkSession.range(1).select(*nothing)
    out = sets.union(total).groupBy("area_class", "intensity", "gid").agg(
        F.sum("day_volume").alias("total_volume"),
        F.count("date").alias("days"),
        F.sum("day_counted_rows").alias("counted_rows"),
        F.sum(F.when(F.col("date").isNotNull(), F.coalesce("day_incidents", F.lit(0)))).alias("incidents"),
    )
    # grouping_id bits: area_class 4, intensity 2, date 1 (date is in every set, so its bit is 0).
    level = (F.col("gid") / 2).cast("int")
    return out.select(
        "area_class",
        "intensity",
        level.cast("int").alias("level"),
        "total_volume",
        "days",
        _ratio(F.col("total_volume"), F.col("days")).alias("avg_daily_volume"),
        _ratio(F.col("total_volume"), F.col("counted_rows")).alias("avg_hourly_volume"),
        _ratio(F.coalesce("incidents", F.lit(0)), F.col("days")).alias("avg_incidents_per_day"),
    )
