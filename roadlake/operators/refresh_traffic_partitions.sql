-- Expected rows of refresh_traffic_partitions, over the raw feed tables (DuckDB).
SELECT * FROM traffic
