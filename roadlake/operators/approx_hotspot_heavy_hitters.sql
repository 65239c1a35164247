-- Expected rows of approx_hotspot_heavy_hitters, over the raw feed tables (DuckDB).
cells AS (
    SELECT *, CAST(floor(round(latitude * 1000000) / 10000) AS BIGINT) AS cell_lat,
              CAST(floor(round(longitude * 1000000) / 10000) AS BIGINT) AS cell_lon
    FROM incidents WHERE NOT (latitude = 0 AND longitude = 0)
),
density AS (
    SELECT cell_lat, cell_lon, count(*) AS crashes, CAST(sum(persons_injured) AS BIGINT) AS injured,
           CAST(sum(persons_killed) AS BIGINT) AS killed
    FROM cells GROUP BY cell_lat, cell_lon
)
SELECT cell_lat, cell_lon, CAST(crashes AS DOUBLE) AS approx_crashes
FROM density WHERE crashes >= 0.01 * (SELECT sum(crashes) FROM density)
