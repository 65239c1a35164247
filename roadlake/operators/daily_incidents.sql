-- Expected rows of daily_incidents, over the raw feed tables (DuckDB).
SELECT * FROM incidents_daily
