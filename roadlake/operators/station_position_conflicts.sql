-- Expected rows of station_position_conflicts, over the raw feed tables (DuckDB).
SELECT station_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM stations s2 WHERE s2.station_id = s.station_id)) AS n_positions
FROM stations s WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
