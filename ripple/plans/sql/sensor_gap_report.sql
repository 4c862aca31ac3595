WITH r AS (SELECT DISTINCT id, ts_ms FROM sensor_readings),
l AS (SELECT id, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS prev, ts_ms FROM r)
SELECT id, prev AS gap_start, ts_ms AS gap_end, ts_ms - prev AS gap_ms FROM l WHERE ts_ms - prev > 60000
