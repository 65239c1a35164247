"""Forecasts, pattern groups, hotspot trends and crashes near stations, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from roadlake import jobs, schemas
from roadlake.operators import models, trends
from roadlake.sources.feeds import read_feed
from roadlake.sources.sinks import EXACT_CSV
from tests.feeds import weather_days

DAILY = "station_id long, date date, daily_volume long, hours_reported long"
POINTS = "latitude double, longitude double, date date, crash_time string, persons_injured long, persons_killed long"


def _days(station: int, volumes: list, first=dt.date(2020, 3, 2)) -> list:
    return [(station, first + dt.timedelta(days=i), v, 24) for i, v in enumerate(volumes)]


def test_every_station_gets_a_forecast_for_each_coming_day(spark):
    days = spark.createDataFrame(_days(1, [100] * 30) + _days(2, [50] * 3) + [(3, dt.date(2020, 3, 5), None, 24)], DAILY)
    rows = models.daily_volume_forecast(days, weather_days(spark, []), horizon_days=5).collect()
    assert {r["date"] for r in rows} == {dt.date(2020, 4, 1) + dt.timedelta(days=i) for i in range(5)}
    assert sorted((r["station_id"], round(r["forecast_volume"], 6)) for r in rows) == [(1, 100.0)] * 5 + [(2, 50.0)] * 5


def test_counts_of_test_days_do_not_change_forecasts(spark):
    def forecasts(last_days):
        days = spark.createDataFrame(_days(1, list(range(80, 110)) + last_days) + _days(9, [7], dt.date(2020, 4, 2)), DAILY)
        rows = models.forecast_accuracy(days, weather_days(spark, []), test_days=3).collect()
        return {(r["station_id"], r["date"]): r["forecast_volume"] for r in rows}

    found = forecasts([1, 2, 3])
    assert found == forecasts([900, 0, 77])
    assert len(found) == 4 and found[9, dt.date(2020, 4, 2)] is None


def test_no_counts_give_no_forecasts(spark):
    none = spark.createDataFrame([], DAILY)
    assert models.daily_volume_forecast(none, weather_days(spark, [])).collect() == []
    assert models.forecast_accuracy(none, weather_days(spark, [])).collect() == []


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_no_station_is_nearer_to_another_group(spark, request, which):
    traffic = jobs.traffic(spark, request.getfixturevalue(which))
    shares = {r["station_id"]: r["shares"] for r in trends.hourly_shares(traffic).collect()}
    rows = trends.station_pattern_groups(traffic).collect()
    members = defaultdict(list)
    for r in rows:
        members[r["group_id"]].append(shares[r["station_id"]])
    means = {g: [sum(hour) / len(m) for hour in zip(*m)] for g, m in members.items()}
    assert len(rows) == len(shares) and set(means) == set(range(1, 5))
    for r in rows:
        distances = {g: math.dist(mean, shares[r["station_id"]]) for g, mean in means.items()}
        assert abs(r["distance"] - distances[r["group_id"]]) < 1e-6
        assert distances[r["group_id"]] <= min(distances.values()) + 1e-6
        assert r["group_size"] == len(members[r["group_id"]])


def test_there_are_no_more_groups_than_patterns(spark):
    schema = "station_id long, hours long, veh_count long"
    rows = [(1, 8, 10), (2, 8, 700), (3, 9, 5), (4, 9, 0), (None, 7, 5), (5, 30, 4)]
    groups = trends.station_pattern_groups(spark.createDataFrame(rows, schema)).collect()
    assert {r["station_id"]: (r["group_size"], r["distance"]) for r in groups} == {1: (2, 0.0), 2: (2, 0.0), 3: (1, 0.0)}
    assert trends.station_pattern_groups(spark.createDataFrame([], schema)).collect() == []


def test_stations_of_a_group_stay_in_many_tasks(spark):
    rows = [(1, 8, 10), (2, 8, 20), (3, 17, 5)]
    groups = trends.station_pattern_groups(spark.createDataFrame(rows, "station_id long, hours long, veh_count long"))
    assert "Window" not in groups._jdf.queryExecution().optimizedPlan().toString()


def test_csv_pages_may_order_their_columns_differently(spark, scratch_dir):
    # Made-up registry rows with texts that CSV treats in a special way.
    rows = [(1, "007", "NY", 36, "1U", ' a, "b"', 40.5, -73.25, 1.0, None), (2, "", None, 36, "", "two\nlines", None, 0.1, 2.0, 3.0)]
    table = spark.createDataFrame(rows, schemas.COUNT_STATIONS)
    path = f"{scratch_dir}/with space"
    for part in (table.where("OBJECTID = 1"), table.where("OBJECTID = 2").select(*reversed(table.columns))):
        part.write.mode("append").options(header="true", **EXACT_CSV).csv(path)
    assert sorted(map(tuple, read_feed(spark, path, schemas.COUNT_STATIONS, "csv").collect())) == rows
