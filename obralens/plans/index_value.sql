-- National index: on pages naming table 2, the first number above 500 on a line starting INCC-M.
WITH p AS (
  SELECT DISTINCT capture_id, page_no, text FROM pdf_text
  WHERE text IS NOT NULL AND (contains(text, 'Tabela 2') OR contains(text, 'TABELA 2'))
    AND capture_id IN (SELECT capture_id FROM captures WHERE source_id = 'BR')
), s AS (
  SELECT capture_id, page_no, string_split(text, chr(10)) AS parts FROM p
), l AS (
  SELECT capture_id, page_no, i AS line_no, parts[i] AS text FROM s, range(1, len(parts) + 1) AS r(i)
  WHERE starts_with(trim(parts[i], ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)), 'INCC-M')
), t AS (
  SELECT capture_id, page_no, line_no, regexp_extract_all(text, '\d{1,4}(?:[.,]\d{3})*[.,]\d+') AS toks FROM l
), v AS (
  SELECT capture_id, page_no, line_no, j AS tok_no,
    TRY_CAST(replace(replace(toks[j], '.', ''), ',', '.') AS DECIMAL(18,4)) AS value
  FROM t, range(1, len(toks) + 1) AS r(j)
)
SELECT capture_id, arg_min(page_no, (page_no, line_no, tok_no)) AS page_no,
  arg_min(value, (page_no, line_no, tok_no)) AS value
FROM v WHERE value > 500 GROUP BY capture_id
