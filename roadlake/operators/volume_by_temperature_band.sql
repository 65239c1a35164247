-- Expected rows of volume_by_temperature_band, over the raw feed tables (DuckDB).
banded AS (
    SELECT *, CAST(floor(CAST(temperature_2m_mean AS DECIMAL(20, 6)) / 5) * 5 AS INTEGER) AS band_low FROM fact
),
per AS (
    SELECT band_low, count(*) AS station_hours, CAST(sum(veh_count) AS BIGINT) AS total_volume,
           count(DISTINCT date) AS days,
           CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(DISTINCT date), 0) AS avg_daily_volume,
           CAST(sum(veh_count) AS DOUBLE) / NULLIF(count(veh_count), 0) AS avg_hourly_volume
    FROM banded GROUP BY band_low
),
inc AS (
    SELECT b.band_low, sum(coalesce(d.total_incidents, 0)) AS incidents
    FROM (SELECT DISTINCT band_low, date FROM banded WHERE date IS NOT NULL) b
    LEFT JOIN incidents_daily d ON d.date = b.date GROUP BY b.band_low
)
SELECT per.band_low, station_hours, total_volume, days, avg_daily_volume, avg_hourly_volume,
       CAST(coalesce(inc.incidents, 0) AS DOUBLE) / NULLIF(days, 0) AS avg_incidents_per_day
FROM per LEFT JOIN inc ON per.band_low IS NOT DISTINCT FROM inc.band_low
