"""Runnable jobs: each takes a SparkSession and the folder holding the raw feeds.

These are the entry points a scheduler or a notebook calls.  Every job reads
the whole feeds from ``folder`` (``<folder>/<feed>.parquet``) and returns a
DataFrame.  Jobs whose purpose is to publish a dataset also write it, with
its profiles, under the lake folder of :func:`roadlake.plans.lake.lake_root`
(one sub-folder per feeds folder) and return the dataset read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlake import __version__, schemas
from roadlake.functions.columns import crash_time_order
from roadlake.operators import approx, cube, features, geo, hotspots, incidents, intervals, lags, measures, models
from roadlake.operators import quality, stations, trends
from roadlake.operators import datasets as ds
from roadlake.plans import lake as lk
from roadlake.sources.feeds import feed_stream_path, load_feeds, read_feed, read_feed_table
from roadlake.sources.paged import read_traffic_pages
from roadlake.sources.weather import unpack_daily_series
from roadlake.streaming import incidents as sinc
from roadlake.streaming import traffic as stra


# --- shared inputs -------------------------------------------------------------------


def traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Processed hourly traffic of the feeds in ``folder``."""
    return ds.hourly_traffic(read_feed_table(spark, folder, "lane_counts"))


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """Processed station registry (NY) of the feeds in ``folder``."""
    return ds.station_registry(read_feed_table(spark, folder, "count_stations"))


def weather(spark: SparkSession, folder: str) -> DataFrame:
    """Processed daily weather of the feeds in ``folder``."""
    return ds.daily_weather(read_feed_table(spark, folder, "weather_days"))


def clean_incident_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, geolocated, deduplicated 2020 crashes of the feeds in ``folder``."""
    return ds.incident_points(read_feed_table(spark, folder, "collisions"))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide daily crash totals of the feeds in ``folder``."""
    return ds.daily_incidents(clean_incident_rows(spark, folder))


def station_days(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's volume per station and day, for measures that need no hour."""
    return ds.station_days(load_feeds(spark, folder))


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The station-hour fact built lazily from the feeds in ``folder``."""
    return ds.build_fact(load_feeds(spark, folder))


def ongoing_workspace(spark: SparkSession, folder: str, job: str) -> str:
    """The lake sub-folder of a job that goes on from where its last run ended.

    It depends on the place of the feeds alone, so a run after new pages have
    landed meets the progress and the datasets of the runs before.
    """
    tag = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(lk.lake_root(spark), f"v{__version__}", tag, job)


def lake_of(spark: SparkSession, folder: str, job: str) -> lk.Lake:
    """Where ``job`` publishes for the feeds of ``folder``.

    The place stays the same: each run replaces the datasets there by new
    versions, and a run that fails leaves the last ones readable.
    """
    return lk.Lake(spark, ongoing_workspace(spark, folder, job))


def _publish(spark: SparkSession, folder: str, job: str, dataset: str, df: DataFrame, profiles: dict) -> DataFrame:
    """Write ``df`` and its profiles where the job publishes; return the dataset read back."""
    lake = lake_of(spark, folder, job)
    for name, profile in profiles.items():
        lake.replace(f"quality/{name}", profile)
    return lake.replace(dataset, df)


def _profiled(df: DataFrame):
    """``df`` with its NULL profile and integrity gathered by whatever action runs it next."""
    obs = Observation()
    return df.observe(obs, *quality.profile_metrics(df)), obs


def _write_profiles(lake: lk.Lake, columns: list, obs: Observation, written: DataFrame) -> None:
    """Write the NULL profile and integrity summary that ``obs`` gathered while ``written`` was written."""
    # Spark leaves out the parts of a plan that give no rows, and with them what they would have observed.
    metrics = {} if written.isEmpty() else obs.get
    nulls, summary = quality.profiles_from_metrics(lake.spark, columns, metrics)
    lake.replace("quality/null_profile", nulls.coalesce(1))
    lake.replace("quality/integrity", summary.coalesce(1))


def _publish_profiled(spark: SparkSession, folder: str, job: str, dataset: str, df: DataFrame) -> DataFrame:
    """Write ``df`` with its NULL profile and integrity taken during the same write."""
    lake = lake_of(spark, folder, job)
    observed, obs = _profiled(df)
    written = lake.replace(dataset, observed)
    _write_profiles(lake, df.columns, obs, written)
    return written


# --- landing -------------------------------------------------------------------------


def extract_traffic_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land one state's lane counts unchanged as the raw traffic dataset, with its rows, states and years."""
    raw = lk.extract_traffic_feed(read_feed_table(spark, folder, "lane_counts"))
    landed = _publish(spark, folder, "extract_traffic_feed", "raw/traffic", raw, {})
    lake_of(spark, folder, "extract_traffic_feed").replace("quality/feed_summary", quality.feed_summary(landed))
    return landed


def download_traffic_feed(spark: SparkSession, url: str, state_cd: int = 36, **options) -> DataFrame:
    """Read one state's rows of the paged feed at ``url`` to its end and land them as the raw traffic dataset.

    ``options`` are those of :func:`roadlake.sources.paged.read_paged_feed`.  A
    page that cannot be read fails the job, and the last dataset stays.
    """
    lake = lake_of(spark, url, "download_traffic_feed")
    landed = lake.replace("raw/traffic", read_traffic_pages(spark, url, state_cd, **options))
    lake.replace("quality/feed_summary", quality.feed_summary(landed))
    return landed


def extract_station_registry(spark: SparkSession, delivery: str) -> DataFrame:
    """Land the station registry, delivered as CSV files in the folder ``delivery``, as the raw stations dataset."""
    registry_rows = read_feed(spark, delivery, schemas.COUNT_STATIONS, "csv")
    return lake_of(spark, delivery, "extract_station_registry").replace("raw/stations", registry_rows)


def extract_collision_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the period's collisions unchanged as the raw incidents dataset, with its rows and years."""
    raw = lk.extract_collision_feed(read_feed_table(spark, folder, "collisions"))
    landed = _publish(spark, folder, "extract_collision_feed", "raw/incidents", raw, {})
    summary = quality.collision_feed_summary(landed)
    lake_of(spark, folder, "extract_collision_feed").replace("quality/feed_summary", summary)
    return landed


def unpack_weather_series(spark: SparkSession, folder: str) -> DataFrame:
    """Packed weather payloads to one row per location and local day."""
    return unpack_daily_series(read_feed_table(spark, folder, "weather_payloads"))


def extract_weather_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land location 1's daily weather as the raw weather dataset."""
    raw = lk.extract_weather_feed(read_feed_table(spark, folder, "weather_payloads"))
    return _publish(spark, folder, "extract_weather_feed", "raw/weather", raw, {})


# --- processed and curated datasets ----------------------------------------------------


def clean_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Processed hourly traffic, with the NULL profile and integrity of the narrowed feed and its repeated rows.

    The profile of the narrowed feed is observed while the aggregate is
    written, so the feed is scanned once for both; the report of repeated raw
    rows is its own aggregate.
    """
    raw = read_feed_table(spark, folder, "lane_counts")
    narrowed = ds.narrow_lane_counts(raw)
    observed, obs = _profiled(narrowed)
    lake = lake_of(spark, folder, "clean_traffic")
    lake.replace("quality/repeated_rows", quality.duplicate_report(raw))
    written = lake.replace("processed/traffic", ds.sum_partial_counts(observed))
    _write_profiles(lake, narrowed.columns, obs, written)
    return written


def clean_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Processed station registry of NY, with its repeated rows and NULL profile."""
    raw = read_feed_table(spark, folder, "count_stations")
    out = ds.station_registry(raw)
    narrowed = raw.drop(*ds.STATION_DROP)
    profiles = {"repeated_rows": quality.duplicate_report(narrowed), "null_profile": quality.null_profile(out)}
    return _publish(spark, folder, "clean_stations", "processed/stations", out, profiles)


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Processed weather, unchanged, with NULL profile, integrity and repeated rows."""
    wx = weather(spark, folder)
    lake_of(spark, folder, "clean_weather").replace("quality/repeated_rows", quality.duplicate_report(wx))
    return _publish_profiled(spark, folder, "clean_weather", "processed/weather", wx)


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Processed incidents plus the curated geospatial copy, its CSV export and the daily totals.

    The incidents are computed once: the processed dataset is written and the
    curated copy, the chronological CSV and the daily totals are fed from it.
    """
    before = ds.incidents_in_period(read_feed_table(spark, folder, "collisions"))
    lake = lake_of(spark, folder, "clean_incidents")
    lake.replace("quality/null_profile_before_after", quality.null_profile_before_after(before))
    geolocated = before.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # One aggregate tells both the distinct crashes and how often each was reported.
    copies = lake.replace("quality/report_copies", quality.count_copies(geolocated))
    lake.replace("quality/repeated_rows", copies.where("n_copies > 1"))
    out = lake.replace("processed/incidents", copies.drop("n_copies"))
    lake.replace("curated/incidents_geospatial", out)
    order = [F.col("date").asc_nulls_first(), crash_time_order("crash_time").asc_nulls_first()]
    lake.replace_csv("exports/incidents_geospatial_csv", out, order)
    lake.replace("processed/incidents_daily", ds.daily_incidents(out))
    return out


def daily_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide crash totals per day, published beside (not inside) the incidents dataset."""
    return _publish(spark, folder, "daily_incidents", "processed/incidents_daily", daily_totals(spark, folder), {})


def join_traffic_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Curated traffic_enriched, with station coverage and NULLs before and after the coordinate filter."""
    hourly = lake_of(spark, folder, "join_traffic_stations").replace("processed/traffic", traffic(spark, folder))
    t, s = hourly, registry(spark, folder)
    profiles = {
        "station_coverage": quality.station_coverage(t, s),
        "null_profile_before_after": quality.null_profile_before_after(ds.stations_with_traffic(t, s)),
    }
    return _publish(spark, folder, "join_traffic_stations", "curated/traffic_enriched",
                    ds.geolocated_traffic(t, s), profiles)


def join_traffic_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Curated traffic_weather_enriched, with its NULL profile and integrity taken during the write."""
    joined = ds.traffic_with_weather(ds.geolocated_traffic(traffic(spark, folder), registry(spark, folder)),
                                     weather(spark, folder))
    return _publish_profiled(spark, folder, "join_traffic_weather", "curated/traffic_weather_enriched", joined)


def build_mobility_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The curated fact, with its NULL profile and integrity taken during the write."""
    return _publish_profiled(spark, folder, "build_mobility_fact", "curated/traffic_weather_incidents",
                             fact(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The fact summed up for the dashboard's slicers, as a curated dataset; :func:`cube.slice_cube` answers from it."""
    return _publish(spark, folder, "dashboard_cube", "curated/dashboard_cube", cube.dashboard_cube(fact(spark, folder)), {})


def export_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as one CSV file with a header, read back with the fact's types."""
    return lk.export_fact_csv(fact(spark, folder), ongoing_workspace(spark, folder, "export_fact_csv"))


def build_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Every layered dataset, both exports and the quality table for NY in 2020."""
    return lk.build_lake(spark, folder, ongoing_workspace(spark, folder, "build_lake"))


def resume_lake_build(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the lake left by an earlier run in this job's folder, rebuilding only missing or
    incomplete datasets; with nothing left over it builds the whole lake."""
    return lk.build_lake(spark, folder, ongoing_workspace(spark, folder, "build_lake"), resume=True)


def refresh_traffic_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic partitioned by year and month, the whole feed as one batch over the months already there."""
    root = ongoing_workspace(spark, folder, "refresh_traffic_partitions")
    path = os.path.join(root, "processed", "traffic_by_month")
    return lk.refresh_traffic_partitions(read_feed_table(spark, folder, "lane_counts"), path)


# --- streaming ---------------------------------------------------------------------------


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly station volumes maintained by a stream over the landed lane-count pages."""
    root = ongoing_workspace(spark, folder, "stream_hourly_traffic")
    q = stra.start_hourly_traffic_stream(
        spark, feed_stream_path(folder, "lane_counts"), os.path.join(root, "out"), os.path.join(root, "checkpoint")
    )
    q.awaitTermination()
    return stra.current_hourly_traffic(spark, os.path.join(root, "out"))


def stream_incident_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned crash points maintained by a stream over the landed collision pages."""
    paths = sinc.stream_paths(ongoing_workspace(spark, folder, "stream_incident_dedup"))
    pages = feed_stream_path(folder, "collisions")
    sinc.start_incident_dedup_stream(spark, pages, paths["incidents"], paths["incidents_checkpoint"]).awaitTermination()
    return sinc.current_incidents(spark, paths["incidents"])


def stream_daily_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Daily crash totals maintained by the stream that deduplicates the landed collision pages."""
    paths = sinc.stream_paths(ongoing_workspace(spark, folder, "stream_daily_incidents"))
    sinc.start_incident_dedup_stream(
        spark, feed_stream_path(folder, "collisions"), paths["incidents"], paths["incidents_checkpoint"],
        daily_dir=paths["daily"],
    ).awaitTermination()
    return sinc.current_daily_incidents(spark, paths["daily"])


# --- profiles and checks ---------------------------------------------------------------------

PROFILED_TABLE = "lane_counts"


def null_profile(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    """NULLs per column of one raw feed, in one pass."""
    return quality.null_profile(read_feed_table(spark, folder, table))


def integrity_summary(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    """Data-quality summary row of one raw feed."""
    return quality.integrity_summary(read_feed_table(spark, folder, table))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lane-count rows occurring more than once, with their copies."""
    return quality.duplicate_report(read_feed_table(spark, folder, "lane_counts"))


def volume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Counted vehicles at each step from the raw feed to the fact, with those lost and counted again."""
    return quality.volume_reconciliation(read_feed_table(spark, folder, "lane_counts"), registry(spark, folder),
                                         weather(spark, folder))


def null_profile_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per crash column before and after the coordinate filter."""
    return quality.null_profile_before_after(ds.incidents_in_period(read_feed_table(spark, folder, "collisions")))


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with traffic, those with coordinates, and the share lost."""
    return quality.station_coverage(traffic(spark, folder), registry(spark, folder))


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, states and years of the landed traffic feed."""
    return quality.feed_summary(read_feed_table(spark, folder, "lane_counts"))


def preview_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """First five processed traffic rows in chronological station order."""
    return quality.preview(traffic(spark, folder), 5)


def station_position_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids registered in more than one row."""
    return quality.station_position_conflicts(registry(spark, folder))


def join_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lookup keys (stations, weather dates) and the traffic rows they multiply."""
    return quality.join_key_fanout(registry(spark, folder), read_feed_table(spark, folder, "weather_days"),
                                   traffic(spark, folder))


def unmatched_traffic_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with traffic that drop out of the fact, with reason and volume lost."""
    return quality.unmatched_traffic_stations(traffic(spark, folder), registry(spark, folder))


def weather_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and repeated weather days of 2020."""
    return quality.weather_gap_report(read_feed_table(spark, folder, "weather_days"))


def station_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days with fewer than 24 hours."""
    return quality.station_day_completeness(traffic(spark, folder))


def station_registry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per state of the raw registry: records, stations, geolocated and non-numeric ids."""
    return quality.station_registry_summary(read_feed_table(spark, folder, "count_stations"))


def validate_lane_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of the raw lane-count feed; failing rows go to a quarantine dataset."""
    raw = read_feed_table(spark, folder, "lane_counts")
    flags = quality.lane_count_rule_flags(raw)
    quarantine = lake_of(spark, folder, "validate_lane_counts").replace("quarantine/lane_counts", quality.quarantine_rows(raw, flags))
    return quality.counts_from_quarantine(quarantine, quality.LANE_COUNT_RULES)


def validate_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of the raw collision feed; failing rows go to a quarantine dataset."""
    raw, flags = quality.collision_rule_flags(read_feed_table(spark, folder, "collisions"))
    quarantine = lake_of(spark, folder, "validate_collisions").replace("quarantine/collisions", quality.quarantine_rows(raw, flags))
    return quality.counts_from_quarantine(quarantine, quality.COLLISION_RULES)


# --- features ----------------------------------------------------------------------------------


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic with the weekday (1 = Sunday) and its name derived from the date."""
    return features.calendar_features(traffic(spark, folder))


def snow_day_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather day marked as a snow day when snowfall exceeds 0 cm."""
    return features.snow_day_flag(weather(spark, folder))


def precipitation_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather day with its precipitation class (none, light, moderate, heavy, unknown)."""
    return features.precipitation_classes(weather(spark, folder))


def daily_station_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume and reported hours per station."""
    return features.daily_station_volume(traffic(spark, folder))


# --- measures over the fact ---------------------------------------------------------------------


def total_volume(spark, folder):
    """Total vehicle volume counted in the fact."""
    return measures.total_volume(station_days(spark, folder))


def days_analyzed(spark, folder):
    """Number of distinct days in the fact."""
    return measures.days_analyzed(station_days(spark, folder))


def avg_daily_volume(spark, folder):
    """Average volume per day and per station-day."""
    return measures.avg_daily_volume(station_days(spark, folder))


def avg_hourly_volume(spark, folder):
    """Average volume per reported station-hour."""
    return measures.avg_hourly_volume(fact(spark, folder))


def avg_incidents_per_day(spark, folder):
    """Average city-wide crashes per analysed day, each day's total counted once."""
    return measures.avg_incidents_per_day(fact(spark, folder))


def headline_measures(spark, folder):
    """The dashboard's five headline measures in one row."""
    return measures.headline_measures(fact(spark, folder))


def volume_by_hour(spark, folder):
    """Traffic measures per hour of the day."""
    return measures.volume_by_hour(fact(spark, folder))


def volume_by_weekday(spark, folder):
    """Traffic and crash measures per weekday derived from the date."""
    return measures.volume_by_weekday(fact(spark, folder))


def volume_by_weather(spark, folder):
    """Traffic and crash measures per precipitation class of the day."""
    return measures.volume_by_weather(fact(spark, folder))


def snow_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and crashes on snow days, days without snow and days without weather."""
    return measures.snow_comparison(fact(spark, folder))


def measure_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Error ranges of the averages on snow days and other days, to tell real differences from chance."""
    return intervals.measure_intervals(fact(spark, folder))


def volume_by_temperature_band(spark, folder):
    """Traffic and incident measures per 5 °C band of the day's mean temperature."""
    return measures.volume_by_temperature_band(fact(spark, folder))


def volume_by_area_class(spark, folder):
    """Traffic measures for urban, rural and unknown stations."""
    return measures.volume_by_area_class(fact(spark, folder))


def station_volume_map(spark, folder):
    """Traffic measures per station position, behind the volume map."""
    return measures.station_volume_map(fact(spark, folder))


def volume_by_month(spark, folder):
    """Traffic and crash measures per calendar month."""
    return measures.volume_by_month(fact(spark, folder))


def weekday_hour_heatmap(spark, folder):
    """Volume per weekday and hour of the day."""
    return measures.weekday_hour_heatmap(fact(spark, folder))


def slice_fact(spark, folder):
    """Headline measures of the default dashboard slice (spring mornings, dry days, the city box)."""
    return measures.slice_fact(fact(spark, folder))


def segment_measures(spark, folder):
    """Headline measures per area and weather class with subtotals and a grand total."""
    return measures.segment_measures(fact(spark, folder))


# --- incidents -------------------------------------------------------------------------------------


def incident_density(spark, folder):
    """Crashes, injured and killed per grid cell of 0.01 degree."""
    return incidents.incident_density(clean_incident_rows(spark, folder))


def incident_hotspots(spark, folder):
    """The ten grid cells with most crashes."""
    return incidents.incident_hotspots(incident_density(spark, folder), 10)


def significant_hotspots(spark, folder):
    """Grid cells where crashes gather more than chance explains."""
    return hotspots.significant_hotspots(incident_density(spark, folder))


def adaptive_incident_grid(spark, folder):
    """Crashes in squares that are small where crashes are dense."""
    return hotspots.adaptive_incident_grid(clean_incident_rows(spark, folder))


def borough_hotspots(spark, folder):
    """The ten grid cells with most crashes in each borough."""
    return incidents.borough_hotspots(clean_incident_rows(spark, folder), 10)


def incidents_by_hour(spark, folder):
    """Crashes and casualties per hour of the crash time."""
    return incidents.incidents_by_hour(clean_incident_rows(spark, folder))


def incidents_by_borough_month(spark, folder):
    """Crashes and casualties per borough and month."""
    return incidents.incidents_by_borough_month(clean_incident_rows(spark, folder))


def casualty_summary(spark, folder):
    """Crashes, casualties and injured per crash for each borough."""
    return incidents.casualty_summary(clean_incident_rows(spark, folder))


def crash_causes(spark, folder):
    """Crashes and casualties for each reported contributing factor."""
    return incidents.crash_causes(read_feed_table(spark, folder, "collisions"))


def rolling_incidents_7d(spark, folder):
    """Seven-day trailing mean of daily crashes over 2020."""
    return incidents.rolling_incidents_7d(daily_totals(spark, folder))


def incident_rate_by_weather(spark, folder):
    """Average crashes per day for each precipitation class over every day of 2020."""
    return incidents.incident_rate_by_weather(daily_totals(spark, folder), weather(spark, folder))


def incidents_by_weekday(spark, folder):
    """Average crashes per day for each weekday of 2020, days without crashes counted."""
    return incidents.incidents_by_weekday(daily_totals(spark, folder))


def hourly_incident_ratio(spark, folder):
    """Crashes per million counted vehicles for each hour of the day."""
    return incidents.hourly_incident_ratio(incidents_by_hour(spark, folder), volume_by_hour(spark, folder))


# --- stations and days ------------------------------------------------------------------------------


def congestion_index(spark, folder):
    """Each station's mean hourly volume over its overall mean, per hour of the day."""
    return stations.congestion_index(fact(spark, folder))


def peak_hour_per_station(spark, folder):
    """Each station's busiest hour of the day by mean volume."""
    return stations.peak_hour_per_station(congestion_index(spark, folder))


def top_stations_by_volume(spark, folder):
    """The twenty stations with most counted volume."""
    return stations.top_stations_by_volume(fact(spark, folder), 20)


def weekly_volume_change(spark, folder):
    """Weekly volume per station and its change against the previous reported week."""
    return stations.weekly_volume_change(daily_station_volume(spark, folder))


def station_hour_profile(spark, folder):
    """Mean volume per station and hour, separately for weekdays and weekends."""
    return stations.station_hour_profile(fact(spark, folder))


def snow_day_station_change(spark, folder):
    """Per station, mean daily volume on snow days against days without snow."""
    return stations.snow_day_station_change(fact(spark, folder))


def annual_average_daily_traffic(spark, folder):
    """Each station's average daily traffic of 2020, every month and weekday weighing the same."""
    return trends.annual_average_daily_traffic(daily_station_volume(spark, folder))


def station_change_points(spark, folder):
    """Each station's year cut into steady periods, to date lasting changes of its traffic."""
    return trends.station_change_points(daily_station_volume(spark, folder))


def station_volume_trend(spark, folder):
    """Linear trend of each station's daily volume over 2020."""
    return trends.station_volume_trend(daily_station_volume(spark, folder))


def stuck_counter_runs(spark, folder):
    """Lanes that report the same count for four or more hours in a row."""
    return trends.stuck_counter_runs(read_feed_table(spark, folder, "lane_counts"))


def station_pattern_groups(spark, folder):
    """Stations in four groups by how their traffic spreads over the day."""
    return trends.station_pattern_groups(traffic(spark, folder))


def incident_impact(spark, folder):
    """Per day: counted traffic, crash totals and crashes per million vehicles."""
    return stations.incident_impact(fact(spark, folder))


def weather_traffic_daily(spark, folder):
    """Per day: counted volume beside that day's weather values."""
    return stations.weather_traffic_daily(fact(spark, folder))


# --- spatial -------------------------------------------------------------------------------------------


def nearest_weather_location(spark, folder):
    """Each geolocated station position's nearest weather location."""
    positions = geo.station_positions(registry(spark, folder))
    return geo.nearest_weather_location(positions, read_feed_table(spark, folder, "weather_payloads"))


def build_regional_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with each station's weather from its nearest location; published to the lake."""
    payloads = read_feed_table(spark, folder, "weather_payloads")
    st = registry(spark, folder)
    enriched = ds.geolocated_traffic(traffic(spark, folder), st)
    nearest = geo.nearest_weather_location(geo.station_positions(st), payloads)
    out = geo.regional_fact(enriched, nearest, unpack_daily_series(payloads), daily_totals(spark, folder))
    return _publish(spark, folder, "build_regional_fact", "curated/regional_fact", out, {})


def station_nearby_incidents(spark, folder):
    """Crashes within 1 km of each geolocated station position."""
    positions = geo.station_positions(registry(spark, folder))
    return geo.station_nearby_incidents(positions, clean_incident_rows(spark, folder), 1000.0)


def stations_in_step(spark, folder):
    """Stations within 20 km of each other whose traffic moves together, and by how many hours one follows."""
    return lags.stations_in_step(traffic(spark, folder), geo.station_positions(registry(spark, folder)))


def crash_hour_volume_change(spark, folder):
    """Traffic in station-hours with a crash within 1 km, against the station's usual volume."""
    positions = geo.station_positions(registry(spark, folder))
    return geo.crash_hour_volume_change(traffic(spark, folder), positions, clean_incident_rows(spark, folder))


def crash_recovery_time(spark, folder):
    """Hours until traffic is back to usual after it fell in an hour with a crash within 1 km."""
    positions = geo.station_positions(registry(spark, folder))
    return geo.crash_recovery_time(traffic(spark, folder), positions, clean_incident_rows(spark, folder))


def weather_location_coverage(spark, folder):
    """Stations that each weather location serves, and their distances."""
    payloads = read_feed_table(spark, folder, "weather_payloads")
    return geo.weather_location_coverage(nearest_weather_location(spark, folder), payloads)


def crash_cluster_trend(spark, folder):
    """Month-over-month change of crashes in each connected hotspot area."""
    return incidents.crash_cluster_trend(clean_incident_rows(spark, folder), hotspot_components(spark, folder))


def hotspot_components(spark, folder):
    """Connected areas of busy crash cells (at least 20 crashes)."""
    return geo.hotspot_components(incident_density(spark, folder), 20)


# --- approximate -------------------------------------------------------------------------------------


def approx_distinct_stations_per_day(spark, folder):
    """Approximate number of reporting stations per day."""
    return approx.approx_distinct_stations_per_day(traffic(spark, folder))


def approx_volume_quantiles(spark, folder):
    """Approximate median, 90th and 99th percentile of station-hour volume per hour."""
    return approx.approx_volume_quantiles(traffic(spark, folder))


def approx_hotspot_heavy_hitters(spark, folder):
    """Grid cells holding at least one percent of all crashes."""
    return approx.approx_hotspot_heavy_hitters(incident_density(spark, folder))


# --- models ----------------------------------------------------------------------------------------------


def snow_effect_regression(spark, folder):
    """Least-squares snow-day effect on citywide daily volume, controlling for weekday."""
    return models.snow_effect_regression(fact(spark, folder))


def volume_anomalies(spark, folder):
    """Complete station-days more than three deviations from the station's weekday mean."""
    return models.volume_anomalies(daily_station_volume(spark, folder))


def incident_risk_model(spark, folder):
    """Crash-count model of 2020 days from weather and calendar, flagging risky days."""
    feats = models.daily_crash_features(daily_totals(spark, folder), weather(spark, folder), quality.calendar(spark))
    return models.incident_risk_model(feats)


def daily_volume_forecast(spark, folder):
    """Forecast of each station's daily volume for the two weeks after the counts end."""
    return models.daily_volume_forecast(daily_station_volume(spark, folder), weather(spark, folder))


def forecast_accuracy(spark, folder):
    """Forecasts of the last two weeks' daily volumes, made from the days before, against the counts."""
    return models.forecast_accuracy(daily_station_volume(spark, folder), weather(spark, folder))
