-- Expected rows of incidents_by_borough_month, over the raw feed tables (DuckDB).
SELECT borough, strftime(date, '%Y-%m') AS month, count(*) AS crashes,
       CAST(sum(persons_injured) AS BIGINT) AS injured, CAST(sum(persons_killed) AS BIGINT) AS killed
FROM incidents GROUP BY 1, 2
