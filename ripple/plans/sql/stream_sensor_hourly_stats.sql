WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
g AS (SELECT * FROM m WHERE prev IS NULL OR ts_ms >= prev - 60000)
SELECT id, ts_ms // 3600000 * 3600000 AS window_start, ts_ms // 3600000 * 3600000 + 3600000 AS window_end,
       count(*) AS rows, count(temperature) AS readings, avg(temperature) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM g GROUP BY 1, 2, 3
