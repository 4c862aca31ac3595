WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings WHERE id IS NOT NULL AND isfinite(temperature)),
m AS (SELECT id, ts_ms // 60000 * 60000 AS window_start, avg(temperature) AS avg_temp FROM r GROUP BY 1, 2),
d AS (SELECT window_start, count(*) AS sensors, median(avg_temp) AS median_temp FROM m GROUP BY 1)
SELECT id, window_start, sensors, avg_temp, median_temp FROM m JOIN d USING (window_start)
WHERE abs(avg_temp - median_temp) > 20
