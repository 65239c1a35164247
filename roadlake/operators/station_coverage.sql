-- Expected rows of station_coverage, over the raw feed tables (DuckDB).
SELECT count(DISTINCT station_id) + CASE WHEN count(*) FILTER (WHERE station_id IS NULL) > 0 THEN 1 ELSE 0 END AS stations_with_traffic,
       count(DISTINCT station_id) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS stations_geolocated,
       100.0 * ((count(DISTINCT station_id) + CASE WHEN count(*) FILTER (WHERE station_id IS NULL) > 0 THEN 1 ELSE 0 END)
                - count(DISTINCT station_id) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL))
         / NULLIF(count(DISTINCT station_id) + CASE WHEN count(*) FILTER (WHERE station_id IS NULL) > 0 THEN 1 ELSE 0 END, 0) AS excluded_pct
FROM traffic_stations
