-- Expected rows of annual_average_daily_traffic, over the raw feed tables (DuckDB).
days AS (SELECT station_id, date, sum(veh_count) AS volume FROM traffic
         WHERE station_id IS NOT NULL AND year(date) = 2020
         GROUP BY station_id, date HAVING count(DISTINCT hours) = 24 AND sum(veh_count) IS NOT NULL),
by_month AS (SELECT station_id, month(date) AS m, dayofweek(date) AS dow, avg(volume) AS volume, count(*) AS n
             FROM days GROUP BY ALL),
by_weekday AS (SELECT station_id, dow, avg(volume) AS volume, sum(n) AS n, count(*) AS months
               FROM by_month GROUP BY station_id, dow)
SELECT station_id, CAST(sum(n) AS BIGINT) AS days, CAST(sum(months) AS BIGINT) AS month_weekdays, avg(volume) AS aadt
FROM by_weekday GROUP BY station_id
