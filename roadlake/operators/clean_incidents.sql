-- Expected rows of clean_incidents, over the raw feed tables (DuckDB).
SELECT * FROM incidents
