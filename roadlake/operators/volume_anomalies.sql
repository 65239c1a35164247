-- Expected rows of volume_anomalies, over the raw feed tables (DuckDB).
dsv AS (SELECT station_id, date, sum(veh_count) AS daily_volume, count(DISTINCT hours) AS hours_reported
        FROM traffic WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY station_id, date),
full_ AS (SELECT *, dayofweek(date) AS dw FROM dsv WHERE hours_reported = 24 AND daily_volume IS NOT NULL),
st AS (SELECT station_id, dw, count(*) AS n, avg(daily_volume) AS mean_volume, stddev_samp(daily_volume) AS sd_volume
       FROM full_ GROUP BY station_id, dw)
SELECT f.station_id, f.date, CAST(f.daily_volume AS BIGINT) AS daily_volume, mean_volume, sd_volume,
       (f.daily_volume - mean_volume) / sd_volume AS z
FROM full_ f JOIN st ON f.station_id = st.station_id AND f.dw = st.dw
WHERE n >= 4 AND sd_volume > 0 AND abs((f.daily_volume - mean_volume) / sd_volume) > 3
