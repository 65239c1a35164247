-- Expected rows of volume_reconciliation, over the raw feed tables (DuckDB).
places AS (
    SELECT station_id, count(*) AS n FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY station_id
),
reports AS (SELECT date, count(*) AS n FROM weather GROUP BY date),
steps AS (
    SELECT 1 AS step, 'lane_counts' AS dataset, count(*) AS row_count, sum(veh_count) AS volume, NULL AS lost, NULL AS added
    FROM lane_counts
    UNION ALL
    SELECT 2, 'clean_traffic', count(*), sum(veh_count),
           (SELECT coalesce(sum(veh_count), 0) FROM lane_counts WHERE state_cd IS DISTINCT FROM 36), 0
    FROM traffic
    UNION ALL
    SELECT 3, 'join_traffic_stations', count(*), sum(veh_count),
           (SELECT coalesce(sum(veh_count), 0) FROM traffic t
            WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.station_id = t.station_id)),
           (SELECT coalesce(sum(veh_count * (n - 1)), 0) FROM traffic JOIN places USING (station_id))
    FROM enriched
    UNION ALL
    SELECT 4, 'join_traffic_weather', count(*), sum(veh_count), 0,
           (SELECT coalesce(sum(veh_count * (n - 1)), 0) FROM enriched JOIN reports USING (date))
    FROM traffic_weather
    UNION ALL
    SELECT 5, 'build_mobility_fact', count(*), sum(veh_count), 0, 0 FROM fact
)
SELECT step, dataset, row_count, CAST(coalesce(volume, 0) AS BIGINT) AS volume,
       CAST(lost AS BIGINT) AS lost_volume, CAST(added AS BIGINT) AS added_volume
FROM steps
