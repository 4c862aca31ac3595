WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
g AS (SELECT DISTINCT id, ts_ms FROM m WHERE prev IS NULL OR ts_ms >= prev - 60000),
l AS (SELECT id, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS p, ts_ms FROM g)
SELECT id, p AS gap_start, ts_ms AS gap_end, ts_ms - p AS gap_ms FROM l WHERE ts_ms - p > 60000
