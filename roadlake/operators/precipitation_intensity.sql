-- Expected rows of precipitation_intensity, over the raw feed tables (DuckDB).
SELECT date, precipitation_sum,
       CASE WHEN precipitation_sum IS NULL THEN 'unknown'
            WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) <= 0 THEN 'none'
            WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) < 2.5 THEN 'light'
            WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) < 10 THEN 'moderate'
            ELSE 'heavy' END AS intensity
FROM weather_days
