-- Expected rows of congestion_index, over the raw feed tables (DuckDB).
rows_ AS (SELECT * FROM fact WHERE station_id IS NOT NULL AND hours IS NOT NULL AND veh_count IS NOT NULL),
sm AS (SELECT station_id, avg(veh_count) AS station_mean FROM rows_ GROUP BY station_id),
hm AS (SELECT station_id, hours, avg(veh_count) AS hour_mean FROM rows_ GROUP BY station_id, hours)
SELECT hm.station_id, hm.hours, hour_mean, station_mean, hour_mean / NULLIF(station_mean, 0) AS congestion_index
FROM hm JOIN sm ON hm.station_id = sm.station_id
