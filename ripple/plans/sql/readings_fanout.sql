SELECT 'all' AS branch, count(*) AS rows FROM sensor_readings
UNION ALL SELECT 'ids', count(*) FROM sensor_readings
UNION ALL SELECT 'sensor_1', count(*) FROM sensor_readings WHERE id = 'sensor_1'
