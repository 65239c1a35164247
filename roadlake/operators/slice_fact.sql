-- Expected rows of slice_fact, over the raw feed tables (DuckDB).
kept AS (
    SELECT * FROM fact_classed
    WHERE date BETWEEN DATE '2020-03-01' AND DATE '2020-05-31' AND hours BETWEEN 7 AND 9
      AND intensity IN ('none', 'light') AND latitude BETWEEN 40.4 AND 41.0 AND longitude BETWEEN -74.3 AND -73.6
)
SELECT CAST(sum(veh_count) AS BIGINT) AS total_volume,
       count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume,
       CAST((SELECT sum(coalesce(d.total_incidents, 0)) FROM (SELECT DISTINCT date FROM kept) dd
             LEFT JOIN incidents_daily d ON d.date = dd.date) AS DOUBLE) / NULLIF(count(DISTINCT date), 0)
           AS avg_incidents_per_day
FROM kept
