-- Expected rows of snow_comparison, over the raw feed tables (DuckDB).
SELECT f.snow_class, count(DISTINCT date) AS days, count(*) AS station_hours,
       CAST(sum(veh_count) AS BIGINT) AS total_volume,
       (SELECT CAST(coalesce(sum(coalesce(d.total_incidents, 0)), 0) AS BIGINT)
         FROM (SELECT DISTINCT date FROM fact_classed x WHERE x.snow_class = f.snow_class AND x.date IS NOT NULL) dd
         LEFT JOIN incidents_daily d ON d.date = dd.date) AS incidents,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST((SELECT CAST(coalesce(sum(coalesce(d.total_incidents, 0)), 0) AS BIGINT)
         FROM (SELECT DISTINCT date FROM fact_classed x WHERE x.snow_class = f.snow_class AND x.date IS NOT NULL) dd
         LEFT JOIN incidents_daily d ON d.date = dd.date) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_incidents_per_day
FROM fact_classed f GROUP BY f.snow_class
