-- Expected rows of approx_distinct_stations_per_day, over the raw feed tables (DuckDB).
SELECT date, CAST(count(DISTINCT station_id) AS DOUBLE) AS approx_stations
FROM traffic WHERE date IS NOT NULL GROUP BY date
