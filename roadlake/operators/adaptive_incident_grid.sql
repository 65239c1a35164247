-- Expected rows of adaptive_incident_grid, over the raw feed tables (DuckDB).
placed AS (
    SELECT round(latitude * 1000000) AS lat, round(longitude * 1000000) AS lon, persons_injured, persons_killed
    FROM incidents WHERE NOT (latitude = 0 AND longitude = 0)
),
squares AS (
    SELECT CAST(floor(lat / side) * side AS BIGINT) AS south, CAST(floor(lon / side) * side AS BIGINT) AS west, side,
           count(*) AS crashes, CAST(sum(persons_injured) AS BIGINT) AS injured,
           CAST(sum(persons_killed) AS BIGINT) AS killed
    FROM placed, (SELECT CAST(1024 * 2 ** i AS BIGINT) AS side FROM range(11) AS steps(i))
    GROUP BY 1, 2, 3
)
SELECT * FROM squares AS s
WHERE (crashes <= 100 OR side = 1024) AND NOT EXISTS (
    SELECT 1 FROM squares AS p
    WHERE p.side = 2 * s.side AND p.crashes <= 100
      AND p.south = floor(s.south / p.side) * p.side AND p.west = floor(s.west / p.side) * p.side
)
