-- Expected rows of stream_incident_dedup, over the raw feed tables (DuckDB).
SELECT * FROM incidents
