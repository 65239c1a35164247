"""Plan checks: lookups broadcast, filters and projections reach the scan, profiles scan once,
and no job plans a cartesian product, a nested-loop join or a Python UDF."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from roadlake import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

LAZY_JOBS = [
    "snow_comparison", "headline_measures", "volume_by_hour", "volume_by_weekday", "volume_by_weather",
    "volume_by_month", "volume_by_area_class", "station_volume_map", "weekday_hour_heatmap", "slice_fact",
    "segment_measures", "total_volume", "days_analyzed", "avg_daily_volume", "avg_hourly_volume",
    "avg_incidents_per_day", "calendar_features", "snow_day_flag", "precipitation_intensity",
    "daily_station_volume", "incident_density", "incident_hotspots", "borough_hotspots", "incidents_by_hour",
    "incidents_by_borough_month", "casualty_summary", "rolling_incidents_7d", "incident_rate_by_weather",
    "hourly_incident_ratio", "congestion_index", "peak_hour_per_station", "top_stations_by_volume",
    "weekly_volume_change", "station_hour_profile", "snow_day_station_change", "incident_impact",
    "weather_traffic_daily", "nearest_weather_location", "station_nearby_incidents", "null_profile",
    "integrity_summary", "duplicate_report", "null_profile_before_after", "station_coverage", "feed_summary",
    "preview_hourly_traffic", "station_position_conflicts", "join_key_fanout", "unmatched_traffic_stations",
    "weather_gap_report", "station_day_completeness", "station_registry_summary", "approx_distinct_stations_per_day",
    "approx_volume_quantiles", "unpack_weather_series", "volume_anomalies", "volume_by_temperature_band",
    "incidents_by_weekday",
]


def count_nodes(plan: str, node: str) -> int:
    """Operators of a kind in a formatted plan, counted by their numbered detail headers."""
    return len(re.findall(rf"^\(\d+\) {node}", plan, flags=re.M))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_pairs_and_no_python(spark, small_folder, name):
    plan = plan_of(getattr(jobs, name)(spark, small_folder))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_fact_lookups_broadcast_and_scan_is_pruned(spark, small_folder):
    plan = plan_of(jobs.fact(spark, small_folder))
    assert count_nodes(plan, "BroadcastHashJoin") == 3
    lane_scan = re.search(r"Scan parquet[^\n]*\n(?:[^\n]+\n)*?Location: [^\n]*lane_counts[^\n]*\n(?:[^\n]+\n)*?ReadSchema: ([^\n]*)", plan)
    assert lane_scan, plan
    read_schema = lane_scan.group(1)
    assert "unnamed_column" not in read_schema and "lane" not in read_schema.replace("lane_counts", "")
    assert "EqualTo(state_cd,36)" in plan
    assert "EqualTo(state,NY)" in plan


def test_profile_scans_once(spark, small_folder):
    plan = plan_of(jobs.null_profile(spark, small_folder))
    assert count_nodes(plan, "Scan parquet") == 1
    plan = plan_of(jobs.null_profile_before_after(spark, small_folder))
    assert count_nodes(plan, "Scan parquet") == 1


def test_slicers_reach_the_scan(spark, small_folder):
    plan = plan_of(jobs.slice_fact(spark, small_folder))
    assert "GreaterThanOrEqual(hours,7)" in plan and "LessThanOrEqual(hours,9)" in plan


def test_top_k_is_one_ordered_take(spark, small_folder):
    plan = plan_of(jobs.incident_hotspots(spark, small_folder))
    assert "TakeOrderedAndProject" in plan


def test_collision_period_reaches_the_scan(spark, small_folder):
    plan = plan_of(jobs.clean_incident_rows(spark, small_folder))
    assert "GreaterThanOrEqual(crash_date,2020-01-01)" in plan
