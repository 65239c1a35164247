-- Expected rows of join_key_fanout, over the raw feed tables (DuckDB).
SELECT 'stations' AS side, CAST(station_id AS VARCHAR) AS key_value, count(*) AS copies,
       (SELECT count(*) FROM traffic t WHERE t.station_id = s.station_id) AS affected_rows
FROM stations s WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_id IS NOT NULL
GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'weather', strftime(date, '%Y-%m-%d'), count(*), (SELECT count(*) FROM traffic t WHERE t.date = w.date)
FROM weather_days w WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
