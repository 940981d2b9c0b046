-- Section state of every line: on at a Normal heading, off at an Alto or Baixo heading.
WITH lines AS (
WITH p AS (
  SELECT DISTINCT capture_id, page_no, text FROM pdf_text WHERE text IS NOT NULL AND text <> ''
), s AS (
  SELECT capture_id, page_no, string_split(text, chr(10)) AS parts FROM p
)
SELECT capture_id, page_no, CAST(i AS INTEGER) AS line_no, regexp_replace(parts[i], '\r$', '') AS text
FROM s, range(1, len(parts) + 1) AS r(i)
), f AS (
  SELECT *, CASE WHEN contains(text, 'Padrão Normal') OR contains(text, 'Padrão  Normal') THEN 1
                 WHEN contains(text, 'Padrão Alto') OR contains(text, 'Padrão Baixo') THEN 0 END AS flag
  FROM lines
)
SELECT capture_id, page_no, line_no,
  coalesce(last_value(flag IGNORE NULLS) OVER (PARTITION BY capture_id ORDER BY page_no, line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) = 1 AS in_normal
FROM f
