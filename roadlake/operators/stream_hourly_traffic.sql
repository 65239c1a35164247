-- Expected rows of stream_hourly_traffic, over the raw feed tables (DuckDB).
SELECT * FROM traffic
