-- Expected rows of weekday_hour_heatmap, over the raw feed tables (DuckDB).
SELECT dow, hours, CAST(sum(veh_count) AS BIGINT) AS total_volume, count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume
FROM fact_classed WHERE date IS NOT NULL AND hours IS NOT NULL GROUP BY dow, hours
