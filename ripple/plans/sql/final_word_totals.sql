WITH l AS (SELECT DISTINCT ON (line_id) * FROM text_lines),
s AS (SELECT *, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS stripped FROM l),
a AS (SELECT *, CASE WHEN line <> '' AND stripped = '' THEN CAST([] AS VARCHAR[])
                     ELSE regexp_split_to_array(stripped, '[ \t\n\x0B\f\r]') END AS tokens FROM s),
t AS (SELECT line_id, ts_ms, arrival_ms, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS word FROM a)
SELECT word, count(*) AS count FROM t GROUP BY word
