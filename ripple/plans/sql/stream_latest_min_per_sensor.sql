WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT id, count(*) AS rows, min(temperature) AS min_temp FROM r GROUP BY id
