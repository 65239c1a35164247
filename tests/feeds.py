"""Small made-up feeds for hand-checkable tests; every value is invented for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadlake import schemas
from roadlake.sources.feeds import Feeds


def _rows(schema, dicts):
    names = schema.fieldNames()
    return [tuple(d.get(n) for n in names) for d in dicts]


def lane_counts(spark: SparkSession, rows):
    keys = ("state_cd", "station_id", "rural_urban", "year", "month", "day", "day_of_week", "week_day", "hours",
            "lane", "veh_count")
    dicts = [dict(zip(keys, r), unnamed_column=i, record_type="3") for i, r in enumerate(rows)]
    return spark.createDataFrame(_rows(schemas.LANE_COUNTS, dicts), schemas.LANE_COUNTS)


def count_stations(spark: SparkSession, rows):
    keys = ("OBJECTID", "station_id", "state", "latitude", "longitude")
    return spark.createDataFrame(_rows(schemas.COUNT_STATIONS, [dict(zip(keys, r)) for r in rows]),
                                 schemas.COUNT_STATIONS)


def weather_days(spark: SparkSession, rows):
    return spark.createDataFrame(_rows(schemas.WEATHER_DAYS, [dict(zip(schemas.WEATHER_COLUMNS, r)) for r in rows]),
                                 schemas.WEATHER_DAYS)


def collisions(spark: SparkSession, rows):
    keys = ("collision_id", "crash_date", "crash_time", "borough", "latitude", "longitude",
            "number_of_persons_injured", "number_of_persons_killed")
    return spark.createDataFrame(_rows(schemas.COLLISIONS, [dict(zip(keys, r)) for r in rows]), schemas.COLLISIONS)


def golden(spark: SparkSession) -> Feeds:
    """A tiny region: four stations, three days, five crash reports."""
    import datetime as dt

    lanes = lane_counts(spark, [
        (36, 101, "U", 20, 1, 18, 7, "Sat", 8, 1, 100),
        (36, 101, "U", 20, 1, 18, 7, "Sat", 8, 2, 100),
        (36, 101, "U", 20, 1, 18, 7, "Sat", 9, 1, 50),
        (36, 101, "U", 20, 2, 29, 7, "Sat", 8, 1, 300),
        (36, 102, "R", 20, 1, 18, 7, "Sat", 8, 1, 40),
        (36, 102, "R", 20, 3, 2, 2, "Mon", 0, 1, 10),
        (36, 103, "U", 20, 1, 18, 7, "Sat", 8, 1, 70),
        (36, 104, "U", 20, 1, 18, 7, "Sat", 8, 1, 80),
        (34, 101, "U", 20, 1, 18, 7, "Sat", 8, 1, 999),
    ])
    stations = count_stations(spark, [
        (1, "000101", "NY", 40.73, -74.0),
        (2, "000101", "NY", 40.73, -74.0),
        (3, "000102", "NY", 42.65, -73.75),
        (4, "000103", "NY", None, -73.9),
        (5, "000104", "NJ", 40.7, -74.1),
        (6, "00A105", "NY", 41.0, -73.8),
    ])
    weather = weather_days(spark, [
        (dt.date(2020, 1, 18), -2.0, 8.0, 1.0, 5.0, 12.0),
        (dt.date(2020, 2, 29), 1.5, 0.0, 0.0, 0.0, 20.0),
    ])
    crashes = collisions(spark, [
        (1, "2020-01-18T00:00:00.000", "9:05", "QUEENS", 40.73, -73.8, 1, 0),
        (2, "2020-01-18T00:00:00.000", "9:05", "QUEENS", 40.73, -73.8, 1, 0),
        (3, "2020-01-18T00:00:00.000", "10:00", None, 40.735, -73.795, 2, 1),
        (4, "2020-01-18T00:00:00.000", "11:00", "BRONX", None, None, 5, 0),
        (5, "2020-03-02T00:00:00.000", "0:15", None, 0.0, 0.0, None, 0),
    ])
    payloads = spark.createDataFrame([], schemas.WEATHER_PAYLOADS)
    return Feeds(lane_counts=lanes, count_stations=stations, weather_days=weather, collisions=crashes,
                 weather_payloads=payloads)
