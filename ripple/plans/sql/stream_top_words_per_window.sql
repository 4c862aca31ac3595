WITH l0 AS (SELECT DISTINCT ON (line_id) * FROM text_lines),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM l0),
l AS (SELECT * FROM m WHERE prev IS NULL OR ts_ms >= prev - 60000),
s AS (SELECT *, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS stripped FROM l),
a AS (SELECT *, CASE WHEN line <> '' AND stripped = '' THEN CAST([] AS VARCHAR[])
                     ELSE regexp_split_to_array(stripped, '[ \t\n\x0B\f\r]') END AS tokens FROM s),
t AS (SELECT ts_ms, unnest(tokens) AS word FROM a),
c AS (SELECT ts_ms // 5000 * 5000 AS window_start, word, count(*) AS count FROM t WHERE word <> '' GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank FROM c)
SELECT window_start, window_start + 5000 AS window_end, rank, word, count FROM k WHERE rank <= 10
