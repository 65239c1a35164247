-- Expected rows of weekly_volume_change, over the raw feed tables (DuckDB).
dsv AS (SELECT station_id, date, sum(veh_count) AS daily_volume FROM traffic
        WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY station_id, date),
w AS (SELECT station_id, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(daily_volume) AS BIGINT) AS weekly_volume,
             count(*) AS days_reported FROM dsv GROUP BY 1, 2),
l AS (SELECT *, lag(week_start) OVER (PARTITION BY station_id ORDER BY week_start) AS prev_week_start,
             lag(weekly_volume) OVER (PARTITION BY station_id ORDER BY week_start) AS pv FROM w)
SELECT station_id, week_start, weekly_volume, days_reported, prev_week_start,
       100.0 * (weekly_volume - pv) / NULLIF(pv, 0) AS change_pct
FROM l
