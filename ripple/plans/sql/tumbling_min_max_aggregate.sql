WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       ts_ms // 5000 * 5000 AS window_start, ts_ms // 5000 * 5000 + 5000 AS window_end
FROM r GROUP BY 1, 4, 5
