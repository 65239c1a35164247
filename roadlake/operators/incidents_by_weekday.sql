-- Expected rows of incidents_by_weekday, over the raw feed tables (DuckDB).
cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
days AS (
    SELECT CAST(dayofweek(cal.date) + 1 AS INTEGER) AS dow, coalesce(d.total_incidents, 0) AS crashes,
           coalesce(d.total_injured, 0) AS injured, coalesce(d.total_killed, 0) AS killed
    FROM cal LEFT JOIN incidents_daily d ON d.date = cal.date
)
SELECT dow, CASE dow WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday'
                     WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END AS dow_name,
       count(*) AS days, CAST(sum(crashes) AS BIGINT) AS incidents, CAST(sum(injured) AS BIGINT) AS injured,
       CAST(sum(killed) AS BIGINT) AS killed, CAST(sum(crashes) AS DOUBLE) / count(*) AS avg_incidents_per_day
FROM days GROUP BY dow
