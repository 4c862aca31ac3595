WITH t AS (SELECT DISTINCT id, ts_ms FROM sensor_readings WHERE ts_ms IS NOT NULL),
g AS (SELECT id, ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS gap FROM t),
l(over_ms, up_to_ms) AS (VALUES (0::BIGINT, 1000::BIGINT), (1000, 10000), (10000, 60000), (60000, 300000), (300000, 900000),
                         (900000, 3600000), (3600000, 21600000), (21600000, 86400000), (86400000, NULL))
SELECT id, over_ms, up_to_ms, count(*) AS silences
FROM g JOIN l ON gap > over_ms AND (up_to_ms IS NULL OR gap <= up_to_ms) GROUP BY ALL
