-- Expected rows of avg_daily_volume, over the raw feed tables (DuckDB).
SELECT CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF((SELECT count(*) FROM (SELECT DISTINCT station_id, date FROM fact
           WHERE station_id IS NOT NULL AND date IS NOT NULL)), 0) AS avg_station_day_volume
FROM fact
