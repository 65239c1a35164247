-- Expected rows of segment_measures, over the raw feed tables (DuckDB).
SELECT f.area_class AS area_class, f.intensity AS intensity, 0 AS level, CAST(sum(veh_count) AS BIGINT) AS total_volume,
       count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST((SELECT CAST(coalesce(sum(coalesce(d.total_incidents, 0)), 0) AS BIGINT)
         FROM (SELECT DISTINCT date FROM fact_classed x WHERE x.area_class = f.area_class AND x.intensity = f.intensity AND x.date IS NOT NULL) dd
         LEFT JOIN incidents_daily d ON d.date = dd.date) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_incidents_per_day
FROM fact_classed f GROUP BY f.area_class, f.intensity
UNION ALL
SELECT f.area_class AS area_class, CAST(NULL AS VARCHAR) AS intensity, 1 AS level, CAST(sum(veh_count) AS BIGINT) AS total_volume,
       count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST((SELECT CAST(coalesce(sum(coalesce(d.total_incidents, 0)), 0) AS BIGINT)
         FROM (SELECT DISTINCT date FROM fact_classed x WHERE x.area_class = f.area_class AND x.date IS NOT NULL) dd
         LEFT JOIN incidents_daily d ON d.date = dd.date) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_incidents_per_day
FROM fact_classed f GROUP BY f.area_class
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS area_class, f.intensity AS intensity, 2 AS level, CAST(sum(veh_count) AS BIGINT) AS total_volume,
       count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST((SELECT CAST(coalesce(sum(coalesce(d.total_incidents, 0)), 0) AS BIGINT)
         FROM (SELECT DISTINCT date FROM fact_classed x WHERE x.intensity = f.intensity AND x.date IS NOT NULL) dd
         LEFT JOIN incidents_daily d ON d.date = dd.date) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_incidents_per_day
FROM fact_classed f GROUP BY f.intensity
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS area_class, CAST(NULL AS VARCHAR) AS intensity, 3 AS level, CAST(sum(veh_count) AS BIGINT) AS total_volume,
       count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST((SELECT CAST(coalesce(sum(coalesce(d.total_incidents, 0)), 0) AS BIGINT)
         FROM (SELECT DISTINCT date FROM fact_classed x WHERE TRUE AND x.date IS NOT NULL) dd
         LEFT JOIN incidents_daily d ON d.date = dd.date) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_incidents_per_day
FROM fact_classed f
