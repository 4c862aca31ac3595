WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
g AS (SELECT *, coalesce(ts_ms < prev - 60000, false) AS late FROM m)
SELECT id, ts_ms // 5000 * 5000 AS window_start, ts_ms // 5000 * 5000 + 5000 AS window_end,
       count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       avg(temperature) FILTER (NOT late) AS published_avg, avg(temperature) AS corrected_avg
FROM g GROUP BY 1, 2, 3 HAVING count(*) FILTER (late) > 0
