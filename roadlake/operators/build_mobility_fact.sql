-- Expected rows of build_mobility_fact, over the raw feed tables (DuckDB).
SELECT * FROM fact
