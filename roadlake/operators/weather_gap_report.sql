-- Expected rows of weather_gap_report, over the raw feed tables (DuckDB).
cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT cal.date, count(w.date) AS copies FROM cal LEFT JOIN weather_days w ON w.date = cal.date GROUP BY cal.date)
SELECT date, CASE WHEN copies = 0 THEN 'missing' ELSE 'repeated' END AS status, copies FROM c WHERE copies <> 1
