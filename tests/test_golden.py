"""A golden example small enough to check by hand, and one test per semantic trap.

Every input row in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadlake import schemas
from roadlake.functions.columns import crash_day, date_from_parts, expand_year, precipitation_intensity
from roadlake.operators import datasets as ds
from roadlake.operators import incidents, measures, quality
from roadlake.sources.feeds import read_feed
from tests import feeds as fx


@pytest.fixture(scope="module")
def golden(spark):
    return fx.golden(spark)


def test_hourly_traffic_sums_lanes(spark, golden):
    t = ds.hourly_traffic(golden.lane_counts)
    assert t.count() == 7
    row = t.where("station_id = 101 AND date = DATE '2020-01-18' AND hours = 8").collect()
    assert [r["veh_count"] for r in row] == [200]


def test_station_registry(golden):
    ids = sorted([r["station_id"] for r in ds.station_registry(golden.count_stations).collect()],
                 key=lambda x: (x is None, x))
    assert ids == [101, 102, 103, None]


def test_incident_points_and_daily_totals(golden):
    pts = ds.incident_points(golden.collisions)
    assert pts.count() == 3
    daily = {tuple(r) for r in ds.daily_incidents(pts).collect()}
    assert daily == {(dt.date(2020, 1, 18), 2, 3, 1), (dt.date(2020, 3, 2), 1, None, 0)}


def test_station_coverage(golden):
    t, s = ds.hourly_traffic(golden.lane_counts), ds.station_registry(golden.count_stations)
    r = quality.station_coverage(t, s).first()
    assert (r["stations_with_traffic"], r["stations_geolocated"]) == (4, 2)
    assert r["excluded_pct"] == 50.0


def test_fact_and_measures(golden):
    fact = ds.build_fact(golden)
    assert sorted(r["veh_count"] for r in fact.collect()) == [10, 40, 50, 200, 300]
    integ = quality.integrity_summary(fact).first()
    assert (integ["row_count"], integ["null_cells"], integ["integrity_pct"]) == (5, 9, -80.0)
    h = measures.headline_measures(fact).first()
    assert (h["total_volume"], h["days"], h["avg_daily_volume"], h["avg_hourly_volume"]) == (600, 3, 200.0, 120.0)
    assert h["avg_incidents_per_day"] == 1.0
    assert measures.avg_daily_volume(fact).first()["avg_station_day_volume"] == 150.0
    snow = {r["snow_class"]: r["total_volume"] for r in measures.snow_comparison(fact).collect()}
    assert snow == {"snow": 290, "no_snow": 300, "unknown": 10}


def test_incident_density_cell(golden):
    cells = [tuple(r) for r in incidents.incident_density(ds.incident_points(golden.collisions)).collect()]
    assert cells == [(4073, -7380, 2, 3, 1)]


def test_adding_a_station_on_existing_dates_keeps_incidents_per_day(spark, golden):
    extra = fx.lane_counts(spark, [(36, 102, "R", 20, 2, 29, 7, "Sat", 5, 1, 7)])
    more = golden.__class__(**{**golden.__dict__, "lane_counts": golden.lane_counts.unionByName(extra)})
    assert measures.avg_incidents_per_day(ds.build_fact(more)).first()[0] == 1.0


# --- traps -----------------------------------------------------------------------


def test_repeated_station_and_weather_keys_multiply_rows(spark, golden):
    stations = fx.count_stations(spark, [(1, "000101", "NY", 40.73, -74.0), (2, "000101", "NY", 40.74, -74.0)])
    weather = golden.weather_days.unionByName(golden.weather_days.where("date = DATE '2020-01-18'"))
    t = ds.hourly_traffic(golden.lane_counts).where("station_id = 101")
    enriched = ds.geolocated_traffic(t, ds.station_registry(stations))
    assert enriched.count() == 6
    joined = ds.traffic_with_weather(enriched, weather)
    assert joined.count() == 10
    fan = {(r["side"], r["key_value"]): r["copies"] for r in
           quality.join_key_fanout(ds.station_registry(stations), weather, t).collect()}
    assert fan == {("stations", "101"): 2, ("weather", "2020-01-18"): 2}


def test_integrity_of_empty_table_is_null(spark):
    empty = spark.createDataFrame([], "a long, b string")
    r = quality.integrity_summary(empty).first()
    assert (r["row_count"], r["null_cells"], r["integrity_pct"], r["needs_treatment"]) == (0, 0, None, False)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_dates_become_null_in_both_modes(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(20, 2, 29), (2020, 2, 30), (2020, 1, None), (2020, 13, 1)], "y long, m long, d long")
        got = [r[0] for r in df.select(date_from_parts(expand_year("y"), "m", "d")).collect()]
        assert got == [dt.date(2020, 2, 29), None, None, None]
        texts = spark.createDataFrame([("junk",), ("2020-02-30T00:00:00.000",), ("2020-03-01T00:00:00.000",), (None,)],
                                      "s string")
        got = [r[0] for r in texts.select(crash_day("s")).collect()]
        assert got == [None, None, dt.date(2020, 3, 1), None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_precipitation_bounds(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (10.0,), (None,), (2.4949,), (0.004,)], "p float")
    got = [r[0] for r in df.select(precipitation_intensity("p")).collect()]
    assert got == ["none", "moderate", "heavy", "unknown", "light", "none"]


def test_station_csv_bound_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stations_csv")
    with open(path + ".csv", "w") as f:
        f.write("state,latitude,station_id,OBJECTID,longitude\nNY,40.5,000777,1,-73.9\n")
    df = read_feed(spark, path + ".csv", schemas.COUNT_STATIONS, fmt="csv")
    r = ds.station_registry(df).first()
    assert (r["station_id"], r["latitude"], r["longitude"]) == (777, 40.5, -73.9)


def test_lanes_disagreeing_on_area_stay_apart(spark):
    lanes = fx.lane_counts(spark, [(36, 9, "U", 20, 1, 6, 2, "Mon", 3, 1, 5), (36, 9, "R", 20, 1, 6, 2, "Mon", 3, 2, 6)])
    assert ds.hourly_traffic(lanes).count() == 2


def test_four_digit_and_two_digit_years_merge(spark):
    lanes = fx.lane_counts(spark, [(36, 9, "U", 20, 1, 6, 2, "Mon", 3, 1, 5), (36, 9, "U", 2020, 1, 6, 2, "Mon", 3, 2, 6)])
    rows = ds.hourly_traffic(lanes).collect()
    assert [(r["year"], r["veh_count"]) for r in rows] == [(2020, 11)]


def test_crash_time_order_is_chronological(spark):
    from roadlake.functions.columns import crash_time_order

    df = spark.createDataFrame([("10:00",), ("9:05",), ("0:15",)], "t string")
    assert [r[0] for r in df.orderBy(crash_time_order("t")).collect()] == ["0:15", "9:05", "10:00"]


def test_empty_feed_keeps_schema(spark):
    empty = spark.createDataFrame([], schemas.LANE_COUNTS)
    out = ds.hourly_traffic(empty)
    assert out.count() == 0 and out.columns == list(schemas.TRAFFIC_COLUMNS)


def test_hotspot_ranks_break_ties_by_cell(spark):
    dens = spark.createDataFrame([(1, 2, 5, 0, 0), (1, 1, 5, 0, 0), (0, 9, 7, 0, 0)],
                                 "cell_lat long, cell_lon long, crashes long, injured long, killed long")
    got = [(r["rank"], r["cell_lat"], r["cell_lon"]) for r in incidents.incident_hotspots(dens, 2).collect()]
    assert got == [(1, 0, 9), (2, 1, 1)]


def test_daily_totals_written_beside_incidents(spark, golden, scratch_dir):
    from roadlake.plans.lake import Lake

    lake = Lake(spark, scratch_dir)
    pts = ds.incident_points(golden.collisions)
    lake.replace("processed/incidents_daily", ds.daily_incidents(pts))
    lake.replace("processed/incidents", pts)
    lake.replace("processed/incidents", pts)
    assert lake.read("processed/incidents_daily").count() == 2
    assert lake.read("processed/incidents").count() == 3


def test_unused_columns_do_not_break_binding(spark):
    df = spark.createDataFrame([(1, "x")], "state_cd long, extra string")
    from roadlake.sources.feeds import bind_by_name

    out = bind_by_name(df, schemas.LANE_COUNTS)
    assert out.columns == schemas.LANE_COUNTS.fieldNames() and out.first()["state_cd"] == 1
    assert out.select(F.col("veh_count")).first()[0] is None


def test_union_pages_aligns_by_name(spark):
    from roadlake.sources.feeds import union_pages

    a = spark.createDataFrame([(1, "x")], "station_id long, week_day string")
    b = spark.createDataFrame([("y", 2, 5)], "week_day string, station_id long, hours long")
    out = union_pages([a, b], schemas.LANE_COUNTS)
    assert out.columns == schemas.LANE_COUNTS.fieldNames()
    assert sorted((r["station_id"], r["week_day"], r["hours"]) for r in out.collect()) == [(1, "x", None), (2, "y", 5)]


def test_sorts_are_chronological(spark, golden):
    t = [(r["station_id"], r["date"], r["hours"]) for r in ds.sort_traffic(ds.hourly_traffic(golden.lane_counts)).collect()]
    assert t == sorted(t)
    times = [r["crash_time"] for r in ds.sort_incidents(ds.incident_points(golden.collisions)).collect()]
    assert times == ["9:05", "10:00", "0:15"]


def test_recommended_conf_sizes_partitions():
    from roadlake.session import PARTITION_BYTES, recommended_conf

    conf = recommended_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // PARTITION_BYTES
    assert recommended_conf(10, 8)["spark.sql.shuffle.partitions"] == "16"


def test_crash_text_range_keeps_every_day_of_the_period(spark):
    from roadlake.functions.columns import crash_date_text_range

    # Made-up crash date texts around the period's edges.
    texts = ["2019-12-31T23:59:59.000", "2020-01-01", "2020-01-01T00:00:00.000", "2020-12-31T23:59:59.999",
             "2020-12-31\U0001F600", "2021-01-01T00:00:00.000", "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    start, end = dt.date(2020, 1, 1), dt.date(2020, 12, 31)
    kept = [r[0] for r in df.where(crash_date_text_range("s", start, end)).collect()]
    assert kept == texts[1:5]
    exact = [r[0] for r in df.where(crash_day("s").between(start, end)).collect()]
    assert set(exact) <= set(kept)
