"""Builders of the processed and curated datasets.

Each builder is lazy and returns the dataset with its declared column order.
They compose into the station-hour fact::

    lane counts -- sum to station-hour --+
    stations ---- one state, dedup ------+-- join on station_id, keep geolocated --+
    weather ----- one row per day ------------------------------------------------+-- join on date --+
    collisions -- keep geolocated, dedup -- totals per day ------------------------------------------+-- join on date -- fact
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake import schemas
from roadlake.functions.columns import (
    crash_date_text_range,
    crash_day,
    date_from_parts,
    expand_year,
    is_geolocated,
    normalize_station_id,
)
from roadlake.operators.joins import broadcast_small, lookup_join

PERIOD_2020 = (dt.date(2020, 1, 1), dt.date(2020, 12, 31))


def period_days(period: tuple[dt.date, dt.date]) -> int:
    """Number of calendar days of an inclusive period."""
    return max((period[1] - period[0]).days + 1, 0)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def normalize_period(period) -> tuple[dt.date, dt.date]:
    start, end = period
    return _as_date(start), _as_date(end)


# --- traffic ---------------------------------------------------------------


def filter_state_code(lane_counts: DataFrame, state_cd: int = 36) -> DataFrame:
    """Lane-count rows of one state; a NULL state code is left out."""
    return lane_counts.where(F.col("state_cd") == F.lit(state_cd))


def hourly_traffic(lane_counts: DataFrame, state_cd: int = 36) -> DataFrame:
    """Processed traffic: one row per station-hour with the summed partial counts.

    Lane and direction rows are partial counts, so equal rows are added, never
    removed.  Two-digit years gain 2000 before grouping, so ``20`` and
    ``2020`` describe the same hour.  The date is NULL when a part is NULL or
    the day does not exist.  Lanes that disagree on rural_urban stay separate.
    The aggregate is partial per task before one shuffle on the eight keys, so
    a hot station spreads over its many station-hours.
    """
    return sum_partial_counts(filter_state_code(lane_counts, state_cd))


TRAFFIC_DROP = ("unnamed_column", "state_cd", "record_type", "fsystem_cd", "direction", "lane", "restrictions")


def narrow_lane_counts(lane_counts: DataFrame, state_cd: int = 36) -> DataFrame:
    """One state's lane counts without the feed columns the processed traffic never uses."""
    return filter_state_code(lane_counts, state_cd).drop(*TRAFFIC_DROP)


def sum_partial_counts(lanes: DataFrame) -> DataFrame:
    """Station-hour volumes from lane rows of one state (see :func:`hourly_traffic`)."""
    src = lanes.select(
        "station_id",
        "rural_urban",
        expand_year("year").alias("year"),
        "month",
        "day",
        "day_of_week",
        "week_day",
        "hours",
        "veh_count",
    )
    agg = src.groupBy(*schemas.TRAFFIC_KEYS).agg(F.sum("veh_count").alias("veh_count"))
    return agg.select(
        "station_id",
        "rural_urban",
        date_from_parts("year", "month", "day").alias("date"),
        "year",
        "month",
        "day",
        "day_of_week",
        "week_day",
        "hours",
        "veh_count",
    )


def sort_traffic(traffic: DataFrame) -> DataFrame:
    """Chronological station order (station, date, hour; NULLs first), for sinks and previews only."""
    return traffic.orderBy(*[F.col(c).asc_nulls_first() for c in ("station_id", "date", "hours")])


# --- stations --------------------------------------------------------------

STATION_DROP = ("OBJECTID", "state_fips", "functional_class", "x", "y")


def station_registry(count_stations: DataFrame, state: str = "NY") -> DataFrame:
    """Processed stations of one state: numeric ids, whole-row duplicates removed.

    The state must match exactly (case and spaces matter).  Rows without
    coordinates stay; one id may keep several rows at different positions.
    """
    rows = count_stations.drop(*STATION_DROP).select(
        normalize_station_id("station_id").alias("station_id"),
        "state",
        "station_location",
        "latitude",
        "longitude",
    )
    return rows.where(F.col("state") == F.lit(state)).distinct()


# --- weather ---------------------------------------------------------------


def daily_weather(weather_days: DataFrame) -> DataFrame:
    """Processed weather: every row unchanged, repeats and gaps included."""
    return weather_days.select(*schemas.WEATHER_COLUMNS)


# --- incidents -------------------------------------------------------------


def incidents_in_period(collisions: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Crash reports of the period, projected and renamed, before any filter on position."""
    start, end = normalize_period(period)
    day = crash_day("crash_date")
    collisions = collisions.where(crash_date_text_range("crash_date", start, end))
    return collisions.select(
        "crash_time",
        "borough",
        "latitude",
        "longitude",
        F.col("number_of_persons_injured").alias("persons_injured"),
        F.col("number_of_persons_killed").alias("persons_killed"),
        day.alias("date"),
    ).where(F.col("date").between(F.lit(start), F.lit(end)))


def incident_points(collisions: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Processed incidents: geolocated crashes of the period without true duplicates.

    Two reports that agree on all seven kept columns are one crash, whatever
    their collision_id.  (0, 0) positions stay; only NULL coordinates drop.
    """
    return incidents_in_period(collisions, period).where(is_geolocated()).distinct()


def sort_incidents(incidents: DataFrame) -> DataFrame:
    """Chronological crash order: date, then the clock time (``9:05`` before ``10:00``)."""
    from roadlake.functions.columns import crash_time_order

    return incidents.orderBy(F.col("date").asc_nulls_first(), crash_time_order("crash_time").asc_nulls_first())


def daily_incidents(incidents: DataFrame) -> DataFrame:
    """City-wide crash, injured and killed totals per day of the cleaned incidents."""
    return incidents.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.sum("persons_injured").alias("total_injured"),
        F.sum("persons_killed").alias("total_killed"),
    )


# --- joins -----------------------------------------------------------------


def station_days(feeds, state: str = "NY", state_cd: int = 36) -> DataFrame:
    """The fact's ``station_id``, ``date`` and ``veh_count``, already added up by day.

    For measures that need no hour: the lane counts meet in one aggregate of
    one row per station and day.  Repeated registry and weather rows repeat a
    day as they repeat its hours in the fact.
    """
    days = filter_state_code(feeds.lane_counts, state_cd).groupBy(
        "station_id", date_from_parts(expand_year("year"), "month", "day").alias("date")
    ).agg(F.sum("veh_count").alias("veh_count"))
    stations = station_registry(feeds.count_stations, state).where(is_geolocated()).select("station_id")
    located = lookup_join(days, stations, "station_id", how="inner")
    return located.join(broadcast_small(feeds.weather_days.select("date")), on="date", how="left")


def stations_with_traffic(traffic: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly traffic left-joined to the registry, before the coordinate filter."""
    lookup = stations.select("station_id", "latitude", "longitude")
    joined = lookup_join(traffic, lookup, "station_id", how="left")
    return joined.select(*schemas.ENRICHED_COLUMNS)


def geolocated_traffic(traffic: DataFrame, stations: DataFrame) -> DataFrame:
    """Curated traffic_enriched: station-hours with coordinates, geolocated rows only.

    An id registered at two positions doubles its traffic, as the registry says.
    """
    return stations_with_traffic(traffic, stations).where(is_geolocated())


def traffic_with_weather(enriched: DataFrame, weather: DataFrame, weather_rows_bound: int | None = None) -> DataFrame:
    """Curated traffic_weather_enriched: each station-hour with its day's weather.

    A repeated weather date repeats the row; rows without weather keep one copy
    with NULL values.
    """
    lookup = broadcast_small(weather.select(*schemas.WEATHER_COLUMNS), known_max_rows=weather_rows_bound)
    return enriched.join(lookup, on="date", how="left").select(*schemas.TRAFFIC_WEATHER_COLUMNS)


def mobility_fact(traffic_weather: DataFrame, incidents_daily: DataFrame, period=PERIOD_2020) -> DataFrame:
    """The fact: traffic, weather and the day's city-wide incident totals on every station-hour.

    Daily totals have one row per day of the period, so their size is bounded
    by the period and they are broadcast without counting.
    """
    lookup = broadcast_small(incidents_daily, known_max_rows=period_days(normalize_period(period)))
    return traffic_weather.join(lookup, on="date", how="left").select(*schemas.FACT_COLUMNS)


def build_fact(feeds, state: str = "NY", state_cd: int = 36, period=PERIOD_2020) -> DataFrame:
    """The fact from the raw feeds (``roadlake.sources.feeds.Feeds``), all steps lazy."""
    traffic = hourly_traffic(feeds.lane_counts, state_cd)
    stations = station_registry(feeds.count_stations, state)
    enriched = geolocated_traffic(traffic, stations)
    weathered = traffic_with_weather(enriched, daily_weather(feeds.weather_days))
    totals = daily_incidents(incident_points(feeds.collisions, period))
    return mobility_fact(weathered, totals, period)
