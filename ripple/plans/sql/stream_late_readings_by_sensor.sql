WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT id, count(*) AS late_rows, max(prev - ts_ms) AS max_behind_ms
FROM m WHERE prev - ts_ms > 60000 GROUP BY id
