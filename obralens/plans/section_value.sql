-- First R-8 amount inside a Normal section of the sectioned publisher's bulletins.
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
  FROM lines WHERE capture_id IN (SELECT capture_id FROM captures WHERE source_id = 'PA')
), tagged AS (
  SELECT *, coalesce(last_value(flag IGNORE NULLS) OVER (PARTITION BY capture_id ORDER BY page_no, line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) = 1 AS in_normal
  FROM f
), cand AS (
  SELECT capture_id, page_no, line_no,
    coalesce(nullif(regexp_extract(text, 'R[-\s]?8.*?(\d{1,3}(?:\.\d{3})*,\d{2})', 1), ''), nullif(regexp_extract(text, '\d{1,3}(?:\.\d{3})*,\d{2}', 0), '')) AS amount
  FROM tagged WHERE in_normal AND regexp_matches(text, '(?i)\bR[-\s]?8\b')
)
SELECT capture_id, arg_min(page_no, (page_no, line_no)) AS page_no, arg_min(line_no, (page_no, line_no)) AS line_no,
  arg_min(CAST(replace(replace(amount, '.', ''), ',', '.') AS DECIMAL(18,4)), (page_no, line_no)) AS value
FROM cand WHERE amount IS NOT NULL GROUP BY capture_id
