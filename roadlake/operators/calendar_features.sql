-- Expected rows of calendar_features, over the raw feed tables (DuckDB).
SELECT *, CAST(dayofweek(date) + 1 AS INTEGER) AS dow, dayname(date) AS dow_name FROM traffic
