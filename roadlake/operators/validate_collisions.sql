-- Expected rows of validate_collisions, over the raw feed tables (DuckDB).
c AS (SELECT *, CASE WHEN regexp_full_match(substr(crash_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d, count(*) OVER (PARTITION BY collision_id) AS id_rows FROM collisions),
r AS (
    SELECT count(*) FILTER (WHERE d IS NULL) AS date_invalid,
           count(*) FILTER (WHERE d IS NOT NULL AND d NOT BETWEEN DATE '2020-01-01' AND DATE '2020-12-31') AS date_outside_period,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(crash_time, '[0-9]{1,2}:[0-9]{2}')
                 AND CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23
                 AND CAST(split_part(crash_time, ':', 2) AS INTEGER) <= 59, FALSE)) AS time_invalid,
           count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_position,
           count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_position,
           count(*) FILTER (WHERE number_of_persons_injured IS NULL OR number_of_persons_injured < 0
                            OR number_of_persons_killed IS NULL OR number_of_persons_killed < 0) AS casualties_invalid,
           count(*) FILTER (WHERE id_rows > 1) AS repeated_id
    FROM c
)
SELECT 'date_invalid' AS rule, date_invalid AS failing_rows FROM r
UNION ALL
SELECT 'date_outside_period' AS rule, date_outside_period AS failing_rows FROM r
UNION ALL
SELECT 'time_invalid' AS rule, time_invalid AS failing_rows FROM r
UNION ALL
SELECT 'no_position' AS rule, no_position AS failing_rows FROM r
UNION ALL
SELECT 'zero_position' AS rule, zero_position AS failing_rows FROM r
UNION ALL
SELECT 'casualties_invalid' AS rule, casualties_invalid AS failing_rows FROM r
UNION ALL
SELECT 'repeated_id' AS rule, repeated_id AS failing_rows FROM r
