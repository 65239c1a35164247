-- Expected rows of extract_weather_feed, over the raw feed tables (DuckDB).
unpacked AS (
    SELECT p.location_id,
           CAST(to_timestamp(p.time_start + i * p.interval_seconds + p.utc_offset_seconds) AS DATE) AS date,
           CAST(p.series[list_position(p.variables, 'temperature_2m_mean')][i + 1] AS FLOAT) AS temperature_2m_mean,
           CAST(p.series[list_position(p.variables, 'precipitation_sum')][i + 1] AS FLOAT) AS precipitation_sum,
           CAST(p.series[list_position(p.variables, 'rain_sum')][i + 1] AS FLOAT) AS rain_sum,
           CAST(p.series[list_position(p.variables, 'snowfall_sum')][i + 1] AS FLOAT) AS snowfall_sum,
           CAST(p.series[list_position(p.variables, 'wind_speed_10m_mean')][i + 1] AS FLOAT) AS wind_speed_10m_mean
    FROM weather_payloads p,
         range(0, CASE WHEN p.time_end > p.time_start AND p.interval_seconds > 0
                       THEN CAST(ceil((p.time_end - p.time_start) / p.interval_seconds) AS BIGINT) ELSE 0 END) t(i)
)
SELECT date, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, wind_speed_10m_mean FROM unpacked WHERE location_id = 1
