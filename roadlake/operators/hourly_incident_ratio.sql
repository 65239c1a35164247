-- Expected rows of hourly_incident_ratio, over the raw feed tables (DuckDB).
ih AS (
    SELECT CASE WHEN regexp_full_match(crash_time, '[0-9]{1,2}:[0-9]{2}')
                 AND CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23
                 AND CAST(split_part(crash_time, ':', 2) AS INTEGER) <= 59
            THEN CAST(split_part(crash_time, ':', 1) AS INTEGER) END AS hour, count(*) AS crashes
    FROM incidents GROUP BY 1
),
vh AS (SELECT CAST(hours AS INTEGER) AS hour, CAST(sum(veh_count) AS BIGINT) AS total_volume FROM fact WHERE hours BETWEEN 0 AND 23 GROUP BY hours)
SELECT coalesce(ih.hour, vh.hour) AS hour, coalesce(ih.crashes, 0) AS crashes, vh.total_volume,
       CAST(coalesce(ih.crashes, 0) AS DOUBLE) * 1000000 / NULLIF(vh.total_volume, 0) AS crashes_per_million
FROM (SELECT * FROM ih WHERE hour BETWEEN 0 AND 23) ih FULL OUTER JOIN vh ON ih.hour = vh.hour
