-- Expected rows of station_registry_summary, over the raw feed tables (DuckDB).
SELECT state, count(*) AS records, count(DISTINCT station_id) AS stations,
       count(DISTINCT station_id) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS geolocated,
       count(DISTINCT station_id) FILTER (WHERE NOT regexp_full_match(station_id, '[0-9]+')) AS non_numeric
FROM count_stations GROUP BY state
