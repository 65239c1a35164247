-- Expected rows of avg_incidents_per_day, over the raw feed tables (DuckDB).
SELECT CAST(sum(coalesce(d.total_incidents, 0)) AS DOUBLE) / NULLIF(count(*), 0) AS avg_incidents_per_day
FROM (SELECT DISTINCT date FROM fact WHERE date IS NOT NULL) dd LEFT JOIN incidents_daily d ON d.date = dd.date
