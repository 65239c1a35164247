-- Expected rows of unmatched_traffic_stations, over the raw feed tables (DuckDB).
SELECT t.station_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = t.station_id) THEN 'not_registered'
            ELSE 'no_coordinates' END AS reason,
       count(*) AS station_hours, CAST(sum(veh_count) AS BIGINT) AS total_volume
FROM traffic t
WHERE t.station_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stations s WHERE s.station_id = t.station_id AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL)
GROUP BY t.station_id
