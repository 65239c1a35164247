-- Expected rows of snow_day_station_change, over the raw feed tables (DuckDB).
sd AS (SELECT station_id, date, snow_class, sum(veh_count) AS v FROM fact_classed
       WHERE station_id IS NOT NULL AND date IS NOT NULL AND snowfall_sum IS NOT NULL GROUP BY 1, 2, 3)
SELECT station_id, count(*) FILTER (WHERE snow_class = 'snow') AS snow_days,
       count(*) FILTER (WHERE snow_class = 'no_snow') AS no_snow_days,
       avg(v) FILTER (WHERE snow_class = 'snow') AS avg_snow_volume,
       avg(v) FILTER (WHERE snow_class = 'no_snow') AS avg_no_snow_volume,
       avg(v) FILTER (WHERE snow_class = 'snow') / NULLIF(avg(v) FILTER (WHERE snow_class = 'no_snow'), 0) AS ratio
FROM sd GROUP BY station_id
