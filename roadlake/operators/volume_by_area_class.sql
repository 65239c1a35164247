-- Expected rows of volume_by_area_class, over the raw feed tables (DuckDB).
SELECT area_class, count(DISTINCT station_id) AS stations, count(*) AS station_hours,
       CAST(sum(veh_count) AS BIGINT) AS total_volume, count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume
FROM fact_classed GROUP BY area_class
