WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT id, avg(temperature) AS avg_temp FROM r GROUP BY id, ts_ms // 5000
