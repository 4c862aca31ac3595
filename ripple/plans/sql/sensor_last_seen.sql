SELECT id, ts_ms AS last_ts_ms, temperature, (SELECT max(ts_ms) FROM sensor_readings) - ts_ms AS silent_ms
FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1
