-- Expected rows of headline_measures, over the raw feed tables (DuckDB).
SELECT CAST(sum(veh_count) AS BIGINT) AS total_volume,
       count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST((SELECT sum(coalesce(d.total_incidents, 0)) FROM (SELECT DISTINCT date FROM fact WHERE date IS NOT NULL) dd
             LEFT JOIN incidents_daily d ON d.date = dd.date) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_incidents_per_day
FROM fact
