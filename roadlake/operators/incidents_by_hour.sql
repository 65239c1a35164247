-- Expected rows of incidents_by_hour, over the raw feed tables (DuckDB).
SELECT CASE WHEN regexp_full_match(crash_time, '[0-9]{1,2}:[0-9]{2}')
                 AND CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23
                 AND CAST(split_part(crash_time, ':', 2) AS INTEGER) <= 59
            THEN CAST(split_part(crash_time, ':', 1) AS INTEGER) END AS hour,
       count(*) AS crashes, CAST(sum(persons_injured) AS BIGINT) AS injured, CAST(sum(persons_killed) AS BIGINT) AS killed
FROM incidents GROUP BY 1
