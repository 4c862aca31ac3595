WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT seq, id, ts_ms, temperature, arrival_ms FROM r
WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)
