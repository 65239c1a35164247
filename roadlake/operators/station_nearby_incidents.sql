-- Expected rows of station_nearby_incidents, over the raw feed tables (DuckDB).
pos AS (SELECT DISTINCT station_id, latitude, longitude FROM stations
        WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
crash AS (SELECT * FROM incidents WHERE NOT (latitude = 0 AND longitude = 0)),
pairs AS (SELECT p.station_id, p.latitude, p.longitude, c.persons_injured
          FROM pos p JOIN crash c ON 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(c.latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - p.longitude) / 2), 2)))) <= 1000)
SELECT p.station_id, p.latitude, p.longitude, count(x.station_id) AS crashes, CAST(coalesce(sum(x.persons_injured), 0) AS BIGINT) AS injured
FROM pos p LEFT JOIN pairs x ON x.station_id = p.station_id AND x.latitude = p.latitude AND x.longitude = p.longitude
GROUP BY p.station_id, p.latitude, p.longitude
