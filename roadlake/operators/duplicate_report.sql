-- Expected rows of duplicate_report, over the raw feed tables (DuckDB).
SELECT *, count(*) AS n_copies FROM lane_counts GROUP BY ALL HAVING count(*) > 1
