-- Expected rows of station_hour_profile, over the raw feed tables (DuckDB).
SELECT station_id, CASE WHEN dow IN (1, 7) THEN 'weekend' ELSE 'weekday' END AS day_type, hours,
       count(*) AS station_hours, avg(veh_count) AS avg_volume
FROM fact_classed WHERE station_id IS NOT NULL AND date IS NOT NULL AND hours IS NOT NULL AND veh_count IS NOT NULL
GROUP BY 1, 2, 3
