SELECT id FROM sensor_readings
