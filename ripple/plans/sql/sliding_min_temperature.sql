WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
w AS (SELECT r.*, (ts_ms // 5000 - k) * 5000 AS window_start FROM r, range(2) g(k))
SELECT id, CASE WHEN count(*) = 1 THEN min(ts_ms) ELSE 0 END AS ts_ms, min(temperature) AS temperature
FROM w GROUP BY id, window_start
