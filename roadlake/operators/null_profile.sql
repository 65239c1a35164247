-- Expected rows of null_profile, over the raw feed tables (DuckDB).
SELECT 'unnamed_column' AS column_name, count(*) FILTER (WHERE unnamed_column IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'record_type' AS column_name, count(*) FILTER (WHERE record_type IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'state_cd' AS column_name, count(*) FILTER (WHERE state_cd IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'fsystem_cd' AS column_name, count(*) FILTER (WHERE fsystem_cd IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'rural_urban' AS column_name, count(*) FILTER (WHERE rural_urban IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'direction' AS column_name, count(*) FILTER (WHERE direction IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'lane' AS column_name, count(*) FILTER (WHERE lane IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'day_of_week' AS column_name, count(*) FILTER (WHERE day_of_week IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'week_day' AS column_name, count(*) FILTER (WHERE week_day IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'hours' AS column_name, count(*) FILTER (WHERE hours IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'veh_count' AS column_name, count(*) FILTER (WHERE veh_count IS NULL) AS null_count FROM lane_counts
UNION ALL
SELECT 'restrictions' AS column_name, count(*) FILTER (WHERE restrictions IS NULL) AS null_count FROM lane_counts
