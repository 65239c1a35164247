-- Expected rows of rolling_incidents_7d, over the raw feed tables (DuckDB).
cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
days AS (SELECT cal.date, coalesce(d.total_incidents, 0) AS total_incidents FROM cal LEFT JOIN incidents_daily d ON d.date = cal.date)
SELECT date, total_incidents,
       avg(total_incidents) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
       CAST(count(*) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS INTEGER) AS days_in_window
FROM days
