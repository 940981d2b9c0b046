-- Every Brazilian amount of each page, left to right, numbered within the page.
WITH p AS (
  SELECT DISTINCT capture_id, page_no, regexp_extract_all(text, '\d{1,3}(?:\.\d{3})*,\d{2}') AS found FROM pdf_text WHERE text IS NOT NULL
)
SELECT capture_id, page_no, CAST(i AS INTEGER) AS ordinal, found[i] AS amount,
  CAST(replace(replace(found[i], '.', ''), ',', '.') AS DECIMAL(18,4)) AS value
FROM p, range(1, len(found) + 1) AS r(i)
