-- Expected rows of station_day_completeness, over the raw feed tables (DuckDB).
SELECT station_id, date, count(DISTINCT hours) FILTER (WHERE hours BETWEEN 0 AND 23) AS hours_reported,
       24 - count(DISTINCT hours) FILTER (WHERE hours BETWEEN 0 AND 23) AS missing_hours
FROM traffic WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY station_id, date
HAVING count(DISTINCT hours) FILTER (WHERE hours BETWEEN 0 AND 23) < 24
