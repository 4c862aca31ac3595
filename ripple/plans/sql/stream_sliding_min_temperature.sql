WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
g AS (SELECT * FROM m WHERE prev IS NULL OR ts_ms >= prev - 60000),
w AS (SELECT g.*, (ts_ms // 5000 - k) * 5000 AS window_start FROM g, range(2) x(k))
SELECT id, CASE WHEN count(*) = 1 THEN min(ts_ms) ELSE 0 END AS ts_ms, min(temperature) AS temperature
FROM w GROUP BY id, window_start
