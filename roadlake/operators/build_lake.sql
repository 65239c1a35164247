-- Expected rows of build_lake: the lake's quality table, over the raw feed tables (DuckDB).
unpacked AS (
    SELECT p.location_id,
           CAST(to_timestamp(p.time_start + i * p.interval_seconds + p.utc_offset_seconds) AS DATE) AS date,
           CAST(p.series[list_position(p.variables, 'temperature_2m_mean')][i + 1] AS FLOAT) AS temperature_2m_mean,
           CAST(p.series[list_position(p.variables, 'precipitation_sum')][i + 1] AS FLOAT) AS precipitation_sum,
           CAST(p.series[list_position(p.variables, 'rain_sum')][i + 1] AS FLOAT) AS rain_sum,
           CAST(p.series[list_position(p.variables, 'snowfall_sum')][i + 1] AS FLOAT) AS snowfall_sum,
           CAST(p.series[list_position(p.variables, 'wind_speed_10m_mean')][i + 1] AS FLOAT) AS wind_speed_10m_mean
    FROM weather_payloads p,
         range(0, CASE WHEN p.time_end > p.time_start AND p.interval_seconds > 0
                       THEN CAST(ceil((p.time_end - p.time_start) / p.interval_seconds) AS BIGINT) ELSE 0 END) t(i)
),
sizes AS (
SELECT 'raw/traffic' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(unnamed_column IS NULL AS BIGINT) + CAST(record_type IS NULL AS BIGINT) + CAST(state_cd IS NULL AS BIGINT) + CAST(fsystem_cd IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(station_id IS NULL AS BIGINT) + CAST(direction IS NULL AS BIGINT) + CAST(lane IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT) + CAST(restrictions IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM (SELECT * FROM lane_counts WHERE state_cd = 36) t
UNION ALL
SELECT 'raw/incidents' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(collision_id IS NULL AS BIGINT) + CAST(crash_date IS NULL AS BIGINT) + CAST(crash_time IS NULL AS BIGINT) + CAST(borough IS NULL AS BIGINT) + CAST(zip_code IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT) + CAST(location IS NULL AS BIGINT) + CAST(on_street_name IS NULL AS BIGINT) + CAST(cross_street_name IS NULL AS BIGINT) + CAST(off_street_name IS NULL AS BIGINT) + CAST(number_of_persons_injured IS NULL AS BIGINT) + CAST(number_of_persons_killed IS NULL AS BIGINT) + CAST(number_of_pedestrians_injured IS NULL AS BIGINT) + CAST(contributing_factor_vehicle_1 IS NULL AS BIGINT) + CAST(contributing_factor_vehicle_2 IS NULL AS BIGINT) + CAST(vehicle_type_code1 IS NULL AS BIGINT) + CAST(vehicle_type_code2 IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM (SELECT * FROM collisions WHERE CASE WHEN regexp_full_match(substr(crash_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d') AS DATE) END
      BETWEEN DATE '2020-01-01' AND DATE '2020-12-31') t
UNION ALL
SELECT 'raw/weather' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(date IS NULL AS BIGINT) + CAST(temperature_2m_mean IS NULL AS BIGINT) + CAST(precipitation_sum IS NULL AS BIGINT) + CAST(rain_sum IS NULL AS BIGINT) + CAST(snowfall_sum IS NULL AS BIGINT) + CAST(wind_speed_10m_mean IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM (SELECT * FROM unpacked WHERE location_id = 1) t
UNION ALL
SELECT 'processed/traffic' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(station_id IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(date IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM traffic t
UNION ALL
SELECT 'processed/stations' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(station_id IS NULL AS BIGINT) + CAST(state IS NULL AS BIGINT) + CAST(station_location IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM stations t
UNION ALL
SELECT 'processed/weather' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(date IS NULL AS BIGINT) + CAST(temperature_2m_mean IS NULL AS BIGINT) + CAST(precipitation_sum IS NULL AS BIGINT) + CAST(rain_sum IS NULL AS BIGINT) + CAST(snowfall_sum IS NULL AS BIGINT) + CAST(wind_speed_10m_mean IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM weather t
UNION ALL
SELECT 'processed/incidents' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(crash_time IS NULL AS BIGINT) + CAST(borough IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT) + CAST(persons_injured IS NULL AS BIGINT) + CAST(persons_killed IS NULL AS BIGINT) + CAST(date IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM incidents t
UNION ALL
SELECT 'processed/incidents_daily' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(date IS NULL AS BIGINT) + CAST(total_incidents IS NULL AS BIGINT) + CAST(total_injured IS NULL AS BIGINT) + CAST(total_killed IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM incidents_daily t
UNION ALL
SELECT 'curated/incidents_geospatial' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(crash_time IS NULL AS BIGINT) + CAST(borough IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT) + CAST(persons_injured IS NULL AS BIGINT) + CAST(persons_killed IS NULL AS BIGINT) + CAST(date IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM incidents t
UNION ALL
SELECT 'curated/traffic_enriched' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(station_id IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(date IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM enriched t
UNION ALL
SELECT 'curated/traffic_weather_enriched' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(date IS NULL AS BIGINT) + CAST(station_id IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT) + CAST(temperature_2m_mean IS NULL AS BIGINT) + CAST(precipitation_sum IS NULL AS BIGINT) + CAST(rain_sum IS NULL AS BIGINT) + CAST(snowfall_sum IS NULL AS BIGINT) + CAST(wind_speed_10m_mean IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM traffic_weather t
UNION ALL
SELECT 'curated/traffic_weather_incidents' AS dataset, count(*) AS row_count, CAST(coalesce(sum(CAST(date IS NULL AS BIGINT) + CAST(station_id IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT) + CAST(temperature_2m_mean IS NULL AS BIGINT) + CAST(precipitation_sum IS NULL AS BIGINT) + CAST(rain_sum IS NULL AS BIGINT) + CAST(snowfall_sum IS NULL AS BIGINT) + CAST(wind_speed_10m_mean IS NULL AS BIGINT) + CAST(total_incidents IS NULL AS BIGINT) + CAST(total_injured IS NULL AS BIGINT) + CAST(total_killed IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM fact t
)
SELECT dataset, row_count, null_cells,
       CASE WHEN row_count = 0 THEN NULL ELSE 100 - CAST(null_cells AS DOUBLE) * 100 / row_count END AS integrity_pct
FROM sizes
