-- Expected rows of integrity_summary, over the raw feed tables (DuckDB).
SELECT count(*) AS row_count, CAST(coalesce(sum(CAST(unnamed_column IS NULL AS BIGINT) + CAST(record_type IS NULL AS BIGINT) + CAST(state_cd IS NULL AS BIGINT) + CAST(fsystem_cd IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(station_id IS NULL AS BIGINT) + CAST(direction IS NULL AS BIGINT) + CAST(lane IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT) + CAST(restrictions IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       100 - CAST(coalesce(sum(CAST(unnamed_column IS NULL AS BIGINT) + CAST(record_type IS NULL AS BIGINT) + CAST(state_cd IS NULL AS BIGINT) + CAST(fsystem_cd IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(station_id IS NULL AS BIGINT) + CAST(direction IS NULL AS BIGINT) + CAST(lane IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT) + CAST(restrictions IS NULL AS BIGINT)), 0) AS DOUBLE) * 100 / NULLIF(count(*), 0) AS integrity_pct,
       100.0 * count(*) FILTER (WHERE (CAST(unnamed_column IS NULL AS BIGINT) + CAST(record_type IS NULL AS BIGINT) + CAST(state_cd IS NULL AS BIGINT) + CAST(fsystem_cd IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(station_id IS NULL AS BIGINT) + CAST(direction IS NULL AS BIGINT) + CAST(lane IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT) + CAST(restrictions IS NULL AS BIGINT)) = 0) / NULLIF(count(*), 0) AS complete_row_pct,
       coalesce(sum(CAST(unnamed_column IS NULL AS BIGINT) + CAST(record_type IS NULL AS BIGINT) + CAST(state_cd IS NULL AS BIGINT) + CAST(fsystem_cd IS NULL AS BIGINT) + CAST(rural_urban IS NULL AS BIGINT) + CAST(station_id IS NULL AS BIGINT) + CAST(direction IS NULL AS BIGINT) + CAST(lane IS NULL AS BIGINT) + CAST(year IS NULL AS BIGINT) + CAST(month IS NULL AS BIGINT) + CAST(day IS NULL AS BIGINT) + CAST(day_of_week IS NULL AS BIGINT) + CAST(week_day IS NULL AS BIGINT) + CAST(hours IS NULL AS BIGINT) + CAST(veh_count IS NULL AS BIGINT) + CAST(restrictions IS NULL AS BIGINT)), 0) > 0 AS needs_treatment
FROM lane_counts
