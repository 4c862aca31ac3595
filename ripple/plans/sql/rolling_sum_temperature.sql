WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT seq, id, sum(temperature) OVER w AS running_sum FROM r
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
