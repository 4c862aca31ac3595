WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings WHERE isfinite(temperature)),
p AS (SELECT seq, id, ts_ms, temperature, lag(ts_ms) OVER w AS previous_ts_ms, lag(temperature) OVER w AS previous_temperature
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq))
SELECT * FROM p WHERE ts_ms - previous_ts_ms <= 5000 AND abs(temperature - previous_temperature) > 10
