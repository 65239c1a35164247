-- Expected rows of crash_hour_volume_change, over the raw feed tables (DuckDB).
pos AS (SELECT DISTINCT station_id, latitude, longitude FROM stations
        WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
crash AS (
    SELECT row_number() OVER () AS crash, latitude, longitude, date, CAST(split_part(crash_time, ':', 1) AS INTEGER) AS hour
    FROM incidents
    WHERE NOT (latitude = 0 AND longitude = 0) AND regexp_full_match(crash_time, '[0-9]{1,2}:[0-9]{2}')
          AND CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23 AND CAST(split_part(crash_time, ':', 2) AS INTEGER) <= 59
),
near AS (
    SELECT p.station_id, c.date, c.hour, count(DISTINCT c.crash) AS crashes
    FROM pos p JOIN crash c ON 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(c.latitude - p.latitude) / 2), 2)
         + cos(radians(p.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - p.longitude) / 2), 2)))) <= 1000
    GROUP BY ALL
),
station_hours AS (
    SELECT station_id, date, hours, CAST(sum(veh_count) AS BIGINT) AS volume FROM traffic
    WHERE station_id IS NOT NULL AND date IS NOT NULL AND hours IS NOT NULL
    GROUP BY ALL HAVING sum(veh_count) IS NOT NULL
),
matched AS (SELECT s.*, n.crashes FROM station_hours s
            LEFT JOIN near n ON n.station_id = s.station_id AND n.date = s.date AND n.hour = s.hours),
usual AS (SELECT station_id, dayofweek(date) AS dow, hours, avg(volume) AS usual_volume
          FROM matched WHERE crashes IS NULL GROUP BY ALL)
SELECT m.station_id, m.date, m.hours, m.crashes, m.volume, u.usual_volume,
       CASE WHEN u.usual_volume <> 0 THEN 100 * (m.volume - u.usual_volume) / u.usual_volume END AS change_pct
FROM matched m
LEFT JOIN usual u ON u.station_id = m.station_id AND u.dow = dayofweek(m.date) AND u.hours = m.hours
WHERE m.crashes IS NOT NULL
