-- Expected rows of weather_traffic_daily, over the raw feed tables (DuckDB).
v AS (SELECT date, CAST(sum(veh_count) AS BIGINT) AS total_volume, count(DISTINCT station_id) AS stations
      FROM fact WHERE date IS NOT NULL GROUP BY date),
wv AS (SELECT DISTINCT date, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, wind_speed_10m_mean FROM fact WHERE date IS NOT NULL),
w AS (SELECT date, count(*) AS variants, any_value(temperature_2m_mean) AS temperature_2m_mean, any_value(precipitation_sum) AS precipitation_sum, any_value(rain_sum) AS rain_sum, any_value(snowfall_sum) AS snowfall_sum, any_value(wind_speed_10m_mean) AS wind_speed_10m_mean FROM wv GROUP BY date)
SELECT v.date, total_volume, stations, CAST(total_volume AS DOUBLE) / NULLIF(stations, 0) AS avg_station_volume,
       CASE WHEN variants = 1 THEN temperature_2m_mean END AS temperature_2m_mean, CASE WHEN variants = 1 THEN precipitation_sum END AS precipitation_sum, CASE WHEN variants = 1 THEN rain_sum END AS rain_sum, CASE WHEN variants = 1 THEN snowfall_sum END AS snowfall_sum, CASE WHEN variants = 1 THEN wind_speed_10m_mean END AS wind_speed_10m_mean, variants > 1 AS conflict
FROM v JOIN w ON v.date = w.date
