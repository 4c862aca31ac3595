WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT id, count(*) AS rows, count(*) FILTER (WHERE arrival_ms - ts_ms > 60000) AS late_rows,
       max(arrival_ms - ts_ms) AS max_delay_ms
FROM r GROUP BY id
