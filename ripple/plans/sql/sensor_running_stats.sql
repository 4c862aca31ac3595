WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT seq, id, count(temperature) OVER w AS readings, sum(temperature) OVER w AS running_sum,
       min(temperature) OVER w AS running_min, max(temperature) OVER w AS running_max FROM r
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
