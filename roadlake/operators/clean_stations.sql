-- Expected rows of clean_stations, over the raw feed tables (DuckDB).
SELECT * FROM stations
