-- Expected rows of incident_rate_by_weather, over the raw feed tables (DuckDB).
cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
wc AS (SELECT DISTINCT date, CASE WHEN precipitation_sum IS NULL THEN 'unknown'
            WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) <= 0 THEN 'none'
            WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) < 2.5 THEN 'light'
            WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) < 10 THEN 'moderate'
            ELSE 'heavy' END AS intensity FROM weather_days),
days AS (
    SELECT cal.date, coalesce(wc.intensity, 'unknown') AS intensity, coalesce(d.total_incidents, 0) AS total_incidents
    FROM cal LEFT JOIN wc ON wc.date = cal.date LEFT JOIN incidents_daily d ON d.date = cal.date
)
SELECT intensity, count(*) AS days, CAST(sum(total_incidents) AS BIGINT) AS incidents,
       CAST(sum(total_incidents) AS DOUBLE) / count(*) AS avg_incidents_per_day
FROM days GROUP BY intensity
