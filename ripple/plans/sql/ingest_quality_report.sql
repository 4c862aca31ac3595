WITH r AS (SELECT DISTINCT ON (seq) *, id IS NULL AS a, temperature IS NULL AS b, coalesce(isnan(temperature), false) AS c,
                  coalesce(isinf(temperature), false) AS d FROM sensor_readings),
n AS (SELECT arrival_ms // 86400000 * 86400000 AS day_start, count(*) AS delivered FROM sensor_readings GROUP BY 1)
SELECT day_start, delivered, delivered - count(*) AS repeated, count(*) FILTER (NOT (a OR b OR c OR d)) AS clean,
       count(*) FILTER (a OR b OR c OR d) AS quarantined, count(*) FILTER (a) AS null_id,
       count(*) FILTER (b) AS null_temperature, count(*) FILTER (c) AS nan_temperature,
       count(*) FILTER (d) AS infinite_temperature
FROM r JOIN n ON r.arrival_ms // 86400000 * 86400000 = n.day_start GROUP BY day_start, delivered
