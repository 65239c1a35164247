-- Expected rows of casualty_summary, over the raw feed tables (DuckDB).
SELECT borough, count(*) AS crashes, CAST(sum(persons_injured) AS BIGINT) AS injured,
       CAST(sum(persons_killed) AS BIGINT) AS killed,
       CAST(sum(persons_injured) AS DOUBLE) / NULLIF(count(persons_injured), 0) AS injured_per_crash
FROM incidents GROUP BY borough
