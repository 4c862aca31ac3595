SELECT DISTINCT ON (id, ts_ms) id, ts_ms, temperature, seq, arrival_ms
FROM sensor_readings WHERE id IS NOT NULL AND isfinite(temperature) ORDER BY id, ts_ms, seq DESC
