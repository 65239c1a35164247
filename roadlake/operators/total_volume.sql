-- Expected rows of total_volume, over the raw feed tables (DuckDB).
SELECT CAST(sum(veh_count) AS BIGINT) AS total_volume FROM fact
