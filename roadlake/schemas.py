"""Declared schemas of the raw feeds and of the lake's datasets.

Feeds are always bound to these schemas by column name, so a landed file with
extra, missing or reordered columns still yields the same typed table.
"""

from pyspark.sql import types as T

LANE_COUNTS = T.StructType(
    [
        T.StructField("unnamed_column", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("state_cd", T.LongType()),
        T.StructField("fsystem_cd", T.LongType()),
        T.StructField("rural_urban", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("direction", T.LongType()),
        T.StructField("lane", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("day_of_week", T.LongType()),
        T.StructField("week_day", T.StringType()),
        T.StructField("hours", T.LongType()),
        T.StructField("veh_count", T.LongType()),
        T.StructField("restrictions", T.LongType()),
    ]
)

COUNT_STATIONS = T.StructType(
    [
        T.StructField("OBJECTID", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("state_fips", T.LongType()),
        T.StructField("functional_class", T.StringType()),
        T.StructField("station_location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

WEATHER_VARIABLES = (
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "wind_speed_10m_mean",
)

WEATHER_DAYS = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(v, T.FloatType()) for v in WEATHER_VARIABLES]
)

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.LongType()),
        T.StructField("time_start", T.LongType()),
        T.StructField("time_end", T.LongType()),
        T.StructField("interval_seconds", T.LongType()),
        T.StructField("variables", T.ArrayType(T.StringType())),
        T.StructField("series", T.ArrayType(T.ArrayType(T.FloatType()))),
    ]
)

COLLISIONS = T.StructType(
    [
        T.StructField("collision_id", T.LongType()),
        T.StructField("crash_date", T.StringType()),
        T.StructField("crash_time", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("on_street_name", T.StringType()),
        T.StructField("cross_street_name", T.StringType()),
        T.StructField("off_street_name", T.StringType()),
        T.StructField("number_of_persons_injured", T.LongType()),
        T.StructField("number_of_persons_killed", T.LongType()),
        T.StructField("number_of_pedestrians_injured", T.LongType()),
        T.StructField("contributing_factor_vehicle_1", T.StringType()),
        T.StructField("contributing_factor_vehicle_2", T.StringType()),
        T.StructField("vehicle_type_code1", T.StringType()),
        T.StructField("vehicle_type_code2", T.StringType()),
    ]
)

FEEDS = {
    "lane_counts": LANE_COUNTS,
    "count_stations": COUNT_STATIONS,
    "weather_days": WEATHER_DAYS,
    "weather_payloads": WEATHER_PAYLOADS,
    "collisions": COLLISIONS,
}

# Column order of the processed and curated datasets.
TRAFFIC_COLUMNS = (
    "station_id",
    "rural_urban",
    "date",
    "year",
    "month",
    "day",
    "day_of_week",
    "week_day",
    "hours",
    "veh_count",
)
TRAFFIC_KEYS = (
    "station_id",
    "rural_urban",
    "year",
    "month",
    "day",
    "day_of_week",
    "week_day",
    "hours",
)
STATION_COLUMNS = ("station_id", "state", "station_location", "latitude", "longitude")
WEATHER_COLUMNS = ("date",) + WEATHER_VARIABLES
INCIDENT_COLUMNS = (
    "crash_time",
    "borough",
    "latitude",
    "longitude",
    "persons_injured",
    "persons_killed",
    "date",
)
DAILY_INCIDENT_COLUMNS = ("date", "total_incidents", "total_injured", "total_killed")
ENRICHED_COLUMNS = (
    "station_id",
    "latitude",
    "longitude",
    "rural_urban",
    "date",
    "year",
    "month",
    "day",
    "day_of_week",
    "week_day",
    "hours",
    "veh_count",
)
TRAFFIC_WEATHER_COLUMNS = (
    ("date", "station_id", "latitude", "longitude")
    + tuple(c for c in ENRICHED_COLUMNS if c not in ("date", "station_id", "latitude", "longitude"))
    + WEATHER_VARIABLES
)
FACT_COLUMNS = TRAFFIC_WEATHER_COLUMNS + ("total_incidents", "total_injured", "total_killed")
