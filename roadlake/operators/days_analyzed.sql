-- Expected rows of days_analyzed, over the raw feed tables (DuckDB).
SELECT count(DISTINCT date) AS days FROM fact
