-- Expected rows of stuck_counter_runs, over the raw feed tables (DuckDB).
lane_hours AS (
    SELECT station_id, direction, lane, hours, sum(veh_count) AS n,
           try(make_date(CASE WHEN year < 100 THEN year + 2000 ELSE year END, month, day)) AS date
    FROM lane_counts
    WHERE state_cd = 36 AND hours BETWEEN 0 AND 23
          AND station_id IS NOT NULL AND direction IS NOT NULL AND lane IS NOT NULL
    GROUP BY ALL
),
numbered AS (SELECT *, date_diff('day', DATE '1970-01-01', date) * 24 + hours AS t
             FROM lane_hours WHERE n IS NOT NULL AND date IS NOT NULL),
breaks AS (SELECT *, CASE WHEN lag(t) OVER w = t - 1 AND lag(n) OVER w = n THEN 0 ELSE 1 END AS fresh
           FROM numbered WINDOW w AS (PARTITION BY station_id, direction, lane ORDER BY t)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY station_id, direction, lane ORDER BY t) AS run FROM breaks)
SELECT station_id, direction, lane, min(date) AS start_date, arg_min(hours, t) AS start_hour,
       count(*) AS run_hours, CAST(min(n) AS BIGINT) AS hourly_count
FROM runs GROUP BY station_id, direction, lane, run HAVING count(*) >= 4
