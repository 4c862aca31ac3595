WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
g AS (SELECT * FROM m WHERE prev IS NULL OR ts_ms >= prev - 60000),
f AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) <= 300000 THEN 0 ELSE 1 END AS new_session FROM g),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT id, min(ts_ms) AS window_start, max(ts_ms) + 300000 AS window_end, count(*) AS rows,
       count(temperature) AS readings, avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM s GROUP BY id, session
