-- Expected rows of nearest_weather_location, over the raw feed tables (DuckDB).
pos AS (SELECT DISTINCT station_id, latitude, longitude FROM stations
        WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
locs AS (SELECT location_id, latitude AS la, longitude AS lo FROM weather_payloads WHERE time_end > time_start AND interval_seconds > 0),
d AS (SELECT p.*, l.location_id, 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(l.la - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(l.la)) * pow(sin(radians(l.lo - p.longitude) / 2), 2)))) AS distance_m FROM pos p, locs l)
SELECT station_id, latitude, longitude, location_id, distance_m FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, latitude, longitude ORDER BY distance_m, location_id) AS rn FROM d)
WHERE rn = 1
