-- Expected rows of daily_station_volume, over the raw feed tables (DuckDB).
SELECT station_id, date, CAST(sum(veh_count) AS BIGINT) AS daily_volume,
       count(DISTINCT hours) AS hours_reported
FROM traffic WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY station_id, date
