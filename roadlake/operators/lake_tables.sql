-- The lake's datasets over the raw feed tables, as DuckDB common table expressions.
traffic AS (
    SELECT station_id, rural_urban,
           try(make_date(year, month, day)) AS date,
           year, month, day, day_of_week, week_day, hours,
           CAST(sum(veh_count) AS BIGINT) AS veh_count
    FROM (
        SELECT station_id, rural_urban,
               CASE WHEN year < 100 THEN year + 2000 ELSE year END AS year,
               month, day, day_of_week, week_day, hours, veh_count
        FROM lane_counts
        WHERE state_cd = 36
    )
    GROUP BY station_id, rural_urban, year, month, day, day_of_week, week_day, hours
),
stations AS (
    SELECT DISTINCT
           CASE WHEN regexp_full_match(station_id, '[0-9]+') THEN TRY_CAST(station_id AS BIGINT) END AS station_id,
           state, station_location, latitude, longitude
    FROM count_stations
    WHERE state = 'NY'
),
weather AS (
    SELECT date, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, wind_speed_10m_mean
    FROM weather_days
),
incidents_period AS (
    SELECT crash_time, borough, latitude, longitude,
           number_of_persons_injured AS persons_injured,
           number_of_persons_killed AS persons_killed,
           CASE WHEN regexp_full_match(substr(crash_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date
    FROM collisions
),
incidents_2020 AS (
    SELECT * FROM incidents_period WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
),
incidents AS (
    SELECT DISTINCT * FROM incidents_2020 WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
incidents_daily AS (
    SELECT date, count(*) AS total_incidents,
           CAST(sum(persons_injured) AS BIGINT) AS total_injured,
           CAST(sum(persons_killed) AS BIGINT) AS total_killed
    FROM incidents
    GROUP BY date
),
traffic_stations AS (
    SELECT t.station_id, s.latitude, s.longitude, t.rural_urban, t.date, t.year, t.month, t.day,
           t.day_of_week, t.week_day, t.hours, t.veh_count
    FROM traffic t LEFT JOIN stations s ON t.station_id = s.station_id
),
enriched AS (
    SELECT * FROM traffic_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
traffic_weather AS (
    SELECT e.date, e.station_id, e.latitude, e.longitude, e.rural_urban, e.year, e.month, e.day,
           e.day_of_week, e.week_day, e.hours, e.veh_count,
           w.temperature_2m_mean, w.precipitation_sum, w.rain_sum, w.snowfall_sum, w.wind_speed_10m_mean
    FROM enriched e LEFT JOIN weather w ON e.date = w.date
),
fact AS (
    SELECT tw.*, d.total_incidents, d.total_injured, d.total_killed
    FROM traffic_weather tw LEFT JOIN incidents_daily d ON tw.date = d.date
),
fact_classed AS (
    SELECT *,
           CASE WHEN snowfall_sum IS NULL THEN 'unknown' WHEN snowfall_sum > 0 THEN 'snow' ELSE 'no_snow' END
               AS snow_class,
           CASE WHEN precipitation_sum IS NULL THEN 'unknown'
                WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) <= 0 THEN 'none'
                WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) < 2.5 THEN 'light'
                WHEN round(CAST(precipitation_sum AS DECIMAL(20, 6)), 2) < 10 THEN 'moderate'
                ELSE 'heavy' END AS intensity,
           CASE WHEN rural_urban = 'U' THEN 'urban' WHEN rural_urban = 'R' THEN 'rural' ELSE 'unknown' END
               AS area_class,
           CAST(dayofweek(date) + 1 AS INTEGER) AS dow
    FROM fact
)
