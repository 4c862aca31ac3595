SELECT seq, id, ts_ms, temperature, arrival_ms FROM sensor_readings WHERE id = 'sensor_3'
