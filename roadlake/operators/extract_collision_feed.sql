-- Expected rows of extract_collision_feed, over the raw feed tables (DuckDB).
SELECT * FROM collisions
WHERE CASE WHEN regexp_full_match(substr(crash_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d') AS DATE) END
      BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
