-- Expected rows of preview_hourly_traffic, over the raw feed tables (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY station_id NULLS FIRST, date NULLS FIRST, hours NULLS FIRST,
           rural_urban NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, day_of_week NULLS FIRST,
           week_day NULLS FIRST) AS INTEGER) AS rank, *
FROM traffic
ORDER BY station_id NULLS FIRST, date NULLS FIRST, hours NULLS FIRST, rural_urban NULLS FIRST, year NULLS FIRST,
         month NULLS FIRST, day NULLS FIRST, day_of_week NULLS FIRST, week_day NULLS FIRST
LIMIT 5
