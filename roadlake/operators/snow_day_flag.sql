-- Expected rows of snow_day_flag, over the raw feed tables (DuckDB).
SELECT date, snowfall_sum, snowfall_sum > 0 AS snow_day FROM weather_days
