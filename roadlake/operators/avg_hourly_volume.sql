-- Expected rows of avg_hourly_volume, over the raw feed tables (DuckDB).
SELECT CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume FROM fact
