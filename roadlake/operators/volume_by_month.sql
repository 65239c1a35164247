-- Expected rows of volume_by_month, over the raw feed tables (DuckDB).
months AS (SELECT *, strftime(date, '%Y-%m') AS month_label FROM fact_classed),
per AS (
    SELECT month_label, CAST(sum(veh_count) AS BIGINT) AS total_volume,
       count(DISTINCT date) AS days,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
       CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume
    FROM months GROUP BY month_label
),
inc AS (
    SELECT m.month_label, sum(coalesce(d.total_incidents, 0)) AS incidents
    FROM (SELECT DISTINCT month_label, date FROM months WHERE date IS NOT NULL) m
    LEFT JOIN incidents_daily d ON d.date = m.date GROUP BY m.month_label
)
SELECT per.month_label AS month, total_volume, days, avg_daily_volume, avg_hourly_volume,
       CAST(coalesce(inc.incidents, 0) AS DOUBLE) / NULLIF(days, 0) AS avg_incidents_per_day
FROM per LEFT JOIN inc ON per.month_label IS NOT DISTINCT FROM inc.month_label
