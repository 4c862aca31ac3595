WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
w AS (SELECT r.*, (ts_ms // 5000 - k) * 5000 AS window_start FROM r, range(2) g(k))
SELECT id, avg(temperature) AS avg_temp, window_start, window_start + 10000 AS window_end
FROM w GROUP BY id, window_start
