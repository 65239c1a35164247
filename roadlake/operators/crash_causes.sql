-- Expected rows of crash_causes, over the raw feed tables (DuckDB).
reports AS (
    SELECT DISTINCT * EXCLUDE (collision_id) FROM collisions
    WHERE regexp_full_match(substr(crash_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND CAST(try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d') AS DATE)
              BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
),
crashes AS (SELECT *, row_number() OVER () AS crash FROM reports),
factors AS (
    SELECT crash, contributing_factor_vehicle_1 AS factor FROM crashes
    UNION ALL SELECT crash, contributing_factor_vehicle_2 FROM crashes
),
causes AS (
    SELECT DISTINCT crash, lower(trim(factor, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13)))) AS cause
    FROM factors
)
SELECT cause, count(*) AS crashes, CAST(sum(number_of_persons_injured) AS BIGINT) AS injured,
       CAST(sum(number_of_persons_killed) AS BIGINT) AS killed
FROM crashes LEFT JOIN (SELECT * FROM causes WHERE cause <> '') USING (crash)
GROUP BY cause
