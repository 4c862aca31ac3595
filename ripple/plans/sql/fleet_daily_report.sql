WITH a AS (SELECT DISTINCT id, ts_ms // 86400000 AS day FROM sensor_readings WHERE id IS NOT NULL AND ts_ms IS NOT NULL),
days AS (SELECT unnest(range(min(day), max(day) + 1)) AS day FROM a)
SELECT day * 86400000 AS day_start,
       (SELECT count(*) FROM a WHERE a.day = d.day) AS active,
       (SELECT count(*) FROM (SELECT id FROM a GROUP BY id HAVING min(day) = d.day)) AS new,
       (SELECT count(*) FROM a WHERE a.day = d.day AND id IN (SELECT id FROM a WHERE day < d.day)
                                 AND id NOT IN (SELECT id FROM a WHERE day = d.day - 1)) AS returned,
       (SELECT count(*) FROM a WHERE a.day = d.day - 1 AND id NOT IN (SELECT id FROM a WHERE day = d.day)) AS lost
FROM days d
