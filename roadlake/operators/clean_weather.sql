-- Expected rows of clean_weather, over the raw feed tables (DuckDB).
SELECT * FROM weather
