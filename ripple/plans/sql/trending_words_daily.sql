WITH l AS (SELECT DISTINCT ON (line_id) * FROM text_lines),
t AS (SELECT ts_ms // 86400000 * 86400000 AS day_start, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]')) AS word FROM l),
c AS (SELECT day_start, word, count(*) AS count FROM t WHERE word <> '' GROUP BY 1, 2),
n AS (SELECT day_start, sum(count) AS total FROM c GROUP BY 1),
r AS (SELECT c.day_start, c.word, c.count, coalesce(p.count, 0) AS previous_count,
             c.count / n.total - coalesce(p.count, 0) / b.total AS rise
      FROM c JOIN n USING (day_start) JOIN n b ON b.day_start = c.day_start - 86400000
      LEFT JOIN c p ON p.day_start = b.day_start AND p.word = c.word),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY day_start ORDER BY rise DESC, word) AS INTEGER) AS rank FROM r WHERE rise > 0)
SELECT day_start, rank, word, count, previous_count, rise FROM k WHERE rank <= 10
