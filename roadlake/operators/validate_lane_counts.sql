-- Expected rows of validate_lane_counts, over the raw feed tables (DuckDB).
r AS (
    SELECT count(*) FILTER (WHERE station_id IS NULL) AS station_id_null,
           count(*) FILTER (WHERE hours IS NULL OR hours < 0 OR hours > 23) AS hours_invalid,
           count(*) FILTER (WHERE try(make_date(CASE WHEN year < 100 THEN year + 2000 ELSE year END, month, day)) IS NULL) AS date_invalid,
           count(*) FILTER (WHERE veh_count IS NULL OR veh_count < 0) AS veh_count_invalid,
           count(*) FILTER (WHERE state_cd IS NULL OR state_cd <> 36) AS state_other,
           count(*) FILTER (WHERE try(make_date(CASE WHEN year < 100 THEN year + 2000 ELSE year END, month, day)) IS NOT NULL AND dayofweek(try(make_date(CASE WHEN year < 100 THEN year + 2000 ELSE year END, month, day))) + 1 <> day_of_week) AS weekday_mismatch
    FROM lane_counts
)
SELECT 'station_id_null' AS rule, station_id_null AS failing_rows FROM r
UNION ALL
SELECT 'hours_invalid' AS rule, hours_invalid AS failing_rows FROM r
UNION ALL
SELECT 'date_invalid' AS rule, date_invalid AS failing_rows FROM r
UNION ALL
SELECT 'veh_count_invalid' AS rule, veh_count_invalid AS failing_rows FROM r
UNION ALL
SELECT 'state_other' AS rule, state_other AS failing_rows FROM r
UNION ALL
SELECT 'weekday_mismatch' AS rule, weekday_mismatch AS failing_rows FROM r
