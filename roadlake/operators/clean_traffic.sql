-- Expected rows of clean_traffic, over the raw feed tables (DuckDB).
SELECT * FROM traffic
