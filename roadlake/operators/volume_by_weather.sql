-- Expected rows of volume_by_weather, over the raw feed tables (DuckDB).
SELECT f.intensity, CAST(sum(veh_count) AS BIGINT) AS total_volume,
       count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST((SELECT CAST(coalesce(sum(coalesce(d.total_incidents, 0)), 0) AS BIGINT)
         FROM (SELECT DISTINCT date FROM fact_classed x WHERE x.intensity IS NOT DISTINCT FROM f.intensity AND x.date IS NOT NULL) dd
         LEFT JOIN incidents_daily d ON d.date = dd.date) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_incidents_per_day
FROM fact_classed f WHERE TRUE
GROUP BY f.intensity
