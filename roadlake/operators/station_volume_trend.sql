-- Expected rows of station_volume_trend, over the raw feed tables (DuckDB).
days AS (SELECT station_id, date, CAST(sum(veh_count) AS DOUBLE) AS volume FROM traffic
         WHERE station_id IS NOT NULL AND year(date) = 2020
         GROUP BY station_id, date HAVING sum(veh_count) IS NOT NULL)
SELECT station_id, count(*) AS days, avg(volume) AS mean_volume,
       CASE WHEN count(*) > 1 THEN regr_slope(volume, date_diff('day', DATE '2020-01-01', date)) END AS slope
FROM days GROUP BY station_id
