-- Expected rows of join_traffic_weather, over the raw feed tables (DuckDB).
SELECT * FROM traffic_weather
