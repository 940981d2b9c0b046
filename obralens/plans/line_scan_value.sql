-- First amount on the first line carrying a loosely spelled R-8-N code and an amount.
WITH lines AS (
WITH p AS (
  SELECT DISTINCT capture_id, page_no, text FROM pdf_text WHERE text IS NOT NULL AND text <> ''
), s AS (
  SELECT capture_id, page_no, string_split(text, chr(10)) AS parts FROM p
)
SELECT capture_id, page_no, CAST(i AS INTEGER) AS line_no, regexp_replace(parts[i], '\r$', '') AS text
FROM s, range(1, len(parts) + 1) AS r(i)
), cand AS (
  SELECT capture_id, page_no, line_no, regexp_extract(trim(text), '\d{1,3}(?:\.\d{3})*,\d{2}', 0) AS amount
  FROM lines
  WHERE capture_id IN (SELECT capture_id FROM captures WHERE source_id = 'RS')
    AND regexp_matches(text, '(?i)R\s*[- ]?\s*8\s*[- ]?\s*N') AND regexp_matches(text, '\d{1,3}(?:\.\d{3})*,\d{2}')
)
SELECT capture_id, arg_min(page_no, (page_no, line_no)) AS page_no, arg_min(line_no, (page_no, line_no)) AS line_no,
  arg_min(CAST(replace(replace(amount, '.', ''), ',', '.') AS DECIMAL(18,4)), (page_no, line_no)) AS value
FROM cand GROUP BY capture_id
