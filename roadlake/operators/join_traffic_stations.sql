-- Expected rows of join_traffic_stations, over the raw feed tables (DuckDB).
SELECT * FROM enriched
