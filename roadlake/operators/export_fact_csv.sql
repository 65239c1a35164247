-- Expected rows of export_fact_csv, over the raw feed tables (DuckDB).
SELECT * FROM fact
