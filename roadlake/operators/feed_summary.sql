-- Expected rows of feed_summary, over the raw feed tables (DuckDB).
SELECT count(*) AS row_count,
       coalesce((SELECT string_agg(CAST(s AS VARCHAR), ',' ORDER BY s) FROM (SELECT DISTINCT state_cd AS s FROM lane_counts WHERE state_cd IS NOT NULL)), '') AS states,
       coalesce((SELECT string_agg(CAST(y AS VARCHAR), ',' ORDER BY y) FROM (SELECT DISTINCT year AS y FROM lane_counts WHERE year IS NOT NULL)), '') AS years
FROM lane_counts
