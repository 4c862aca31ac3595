WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
f AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) <= 300000 THEN 0 ELSE 1 END AS new_session FROM r),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT id, min(ts_ms) AS window_start, max(ts_ms) + 300000 AS window_end, count(*) AS count, min(temperature) AS min_temp
FROM s GROUP BY id, session
