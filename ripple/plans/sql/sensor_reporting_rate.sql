SELECT id, ts_ms // 60000 * 60000 AS window_start, ts_ms // 60000 * 60000 + 60000 AS window_end,
       count(DISTINCT ts_ms) AS readings, count(DISTINCT ts_ms) / 600.0::DOUBLE AS share
FROM sensor_readings GROUP BY 1, 2, 3
