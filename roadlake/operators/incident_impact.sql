-- Expected rows of incident_impact, over the raw feed tables (DuckDB).
SELECT f.date, CAST(sum(veh_count) AS BIGINT) AS total_volume, count(*) AS station_hours,
       coalesce(max(d.total_incidents), 0) AS total_incidents, coalesce(max(d.total_injured), 0) AS total_injured,
       coalesce(max(d.total_killed), 0) AS total_killed,
       CAST(coalesce(max(d.total_incidents), 0) AS DOUBLE) * 1000000 / NULLIF(sum(veh_count), 0) AS incidents_per_million
FROM fact f LEFT JOIN incidents_daily d ON d.date = f.date WHERE f.date IS NOT NULL GROUP BY f.date
