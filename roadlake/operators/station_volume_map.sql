-- Expected rows of station_volume_map, over the raw feed tables (DuckDB).
SELECT station_id, latitude, longitude, count(*) AS station_hours,
       CAST(sum(veh_count) AS BIGINT) AS total_volume, count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume
FROM fact GROUP BY station_id, latitude, longitude
