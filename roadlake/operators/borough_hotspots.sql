-- Expected rows of borough_hotspots, over the raw feed tables (DuckDB).
cells AS (
    SELECT *, CAST(floor(round(latitude * 1000000) / 10000) AS BIGINT) AS cell_lat,
              CAST(floor(round(longitude * 1000000) / 10000) AS BIGINT) AS cell_lon
    FROM incidents WHERE NOT (latitude = 0 AND longitude = 0)
),
density AS (
    SELECT cell_lat, cell_lon, count(*) AS crashes, CAST(sum(persons_injured) AS BIGINT) AS injured,
           CAST(sum(persons_killed) AS BIGINT) AS killed
    FROM cells GROUP BY cell_lat, cell_lon
),
bc AS (
    SELECT borough, cell_lat, cell_lon, count(*) AS crashes, CAST(sum(persons_injured) AS BIGINT) AS injured,
           CAST(sum(persons_killed) AS BIGINT) AS killed
    FROM cells WHERE borough IS NOT NULL GROUP BY borough, cell_lat, cell_lon
),
ranked AS (
    SELECT borough, CAST(row_number() OVER (PARTITION BY borough ORDER BY crashes DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
           cell_lat, cell_lon, crashes, injured, killed
    FROM bc
)
SELECT * FROM ranked WHERE rank <= 10
