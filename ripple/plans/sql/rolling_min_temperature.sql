WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT seq, id, first_value(ts_ms) OVER w AS ts_ms, min(temperature) OVER w AS temperature FROM r
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
