WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
g AS (SELECT * FROM m WHERE prev IS NULL OR ts_ms >= prev - 60000)
SELECT id, sum(temperature) / count(temperature) AS avg_temp,
       ts_ms // 5000 * 5000 AS window_start, ts_ms // 5000 * 5000 + 5000 AS window_end
FROM g GROUP BY 1, 3, 4
