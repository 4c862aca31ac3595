WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
v AS (SELECT * FROM m WHERE (prev IS NULL OR ts_ms >= prev - 60000) AND id IS NOT NULL AND isfinite(temperature)),
b AS (SELECT *, temperature > 30 AS hot, lag(temperature > 30) OVER w AND ts_ms - lag(ts_ms) OVER w <= 5000 AS follows
      FROM v WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq)),
s AS (SELECT *, sum(CASE WHEN hot AND follows THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS spell FROM b),
f AS (SELECT *, min(ts_ms) OVER (PARTITION BY id, spell) AS spell_start FROM s WHERE hot)
SELECT DISTINCT ON (id, spell) id, spell_start, ts_ms AS alert_ts_ms, temperature
FROM f WHERE ts_ms - spell_start >= 5000 ORDER BY id, spell, ts_ms, seq
