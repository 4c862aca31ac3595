WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings WHERE id IS NOT NULL AND isfinite(temperature)),
h AS (SELECT id, ts_ms // 3600000 * 3600000 AS hour, count(*) AS readings, avg(temperature) AS mean FROM r GROUP BY 1, 2),
every AS (SELECT id, unnest(range(min(hour), max(hour) + 1, 3600000)) AS window_start FROM h GROUP BY id)
SELECT e.id, window_start, CASE WHEN hour = window_start THEN readings ELSE 0 END AS readings, mean AS avg_temp
FROM every e ASOF JOIN h ON e.id = h.id AND e.window_start >= h.hour
