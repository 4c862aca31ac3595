WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT id, ts_ms // 86400000 * 86400000 AS window_start, ts_ms // 86400000 * 86400000 + 86400000 AS window_end,
       count(*) AS rows, count(temperature) AS readings, avg(temperature) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM r GROUP BY 1, 2, 3
