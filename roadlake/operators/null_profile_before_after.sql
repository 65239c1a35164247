-- Expected rows of null_profile_before_after, over the raw feed tables (DuckDB).
rows_ AS (SELECT * FROM incidents_2020),
c AS (
    SELECT count(*) AS rb, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS ra,
           count(*) FILTER (WHERE crash_time IS NULL) AS b_crash_time, count(*) FILTER (WHERE crash_time IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS a_crash_time,
           count(*) FILTER (WHERE borough IS NULL) AS b_borough, count(*) FILTER (WHERE borough IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS a_borough,
           count(*) FILTER (WHERE latitude IS NULL) AS b_latitude, count(*) FILTER (WHERE latitude IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS a_latitude,
           count(*) FILTER (WHERE longitude IS NULL) AS b_longitude, count(*) FILTER (WHERE longitude IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS a_longitude,
           count(*) FILTER (WHERE persons_injured IS NULL) AS b_persons_injured, count(*) FILTER (WHERE persons_injured IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS a_persons_injured,
           count(*) FILTER (WHERE persons_killed IS NULL) AS b_persons_killed, count(*) FILTER (WHERE persons_killed IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS a_persons_killed,
           count(*) FILTER (WHERE date IS NULL) AS b_date, count(*) FILTER (WHERE date IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS a_date
    FROM rows_
)
SELECT 'crash_time' AS column_name, b_crash_time AS nulls_before, a_crash_time AS nulls_after, rb AS rows_before, ra AS rows_after FROM c
UNION ALL
SELECT 'borough' AS column_name, b_borough AS nulls_before, a_borough AS nulls_after, rb AS rows_before, ra AS rows_after FROM c
UNION ALL
SELECT 'latitude' AS column_name, b_latitude AS nulls_before, a_latitude AS nulls_after, rb AS rows_before, ra AS rows_after FROM c
UNION ALL
SELECT 'longitude' AS column_name, b_longitude AS nulls_before, a_longitude AS nulls_after, rb AS rows_before, ra AS rows_after FROM c
UNION ALL
SELECT 'persons_injured' AS column_name, b_persons_injured AS nulls_before, a_persons_injured AS nulls_after, rb AS rows_before, ra AS rows_after FROM c
UNION ALL
SELECT 'persons_killed' AS column_name, b_persons_killed AS nulls_before, a_persons_killed AS nulls_after, rb AS rows_before, ra AS rows_after FROM c
UNION ALL
SELECT 'date' AS column_name, b_date AS nulls_before, a_date AS nulls_after, rb AS rows_before, ra AS rows_after FROM c
