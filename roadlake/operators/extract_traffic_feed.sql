-- Expected rows of extract_traffic_feed, over the raw feed tables (DuckDB).
SELECT * FROM lane_counts WHERE state_cd = 36
