-- Whole first page: amount after the R-8 label, else the line's second amount, else its only one.
WITH words AS (
  SELECT DISTINCT w.capture_id, w.word_ord, w.text, w.x0, w.top
  FROM pdf_words w JOIN captures c ON c.capture_id = w.capture_id JOIN publishers p ON p.source_id = c.source_id
  WHERE w.page_no = 1 AND list_contains(p.value_rules, 'page_fallback_value')
), o AS (
  SELECT *, lag(top) OVER (PARTITION BY capture_id ORDER BY top, x0, word_ord) AS prev_top FROM words
), l AS (
  SELECT *, sum(CASE WHEN prev_top IS NULL OR top - prev_top > 3 THEN 1 ELSE 0 END)
            OVER (PARTITION BY capture_id ORDER BY top, x0, word_ord ROWS UNBOUNDED PRECEDING) AS line_no
  FROM o
), lines AS (
  SELECT capture_id, CAST(line_no AS INTEGER) AS line_no, string_agg(text, ' ' ORDER BY x0, word_ord) AS text
  FROM l GROUP BY capture_id, line_no
), cand AS (
  SELECT capture_id, line_no,
    coalesce(nullif(regexp_extract(text, 'R-?8.*?(\d{1,3}(?:\.\d{3})*,\d{2})', 1), ''),
             regexp_extract_all(text, '\d{1,3}(?:\.\d{3})*,\d{2}')[2],
             regexp_extract_all(text, '\d{1,3}(?:\.\d{3})*,\d{2}')[1]) AS amount
  FROM lines WHERE regexp_matches(text, '(?i)\bR[-\s]?8\b')
)
SELECT capture_id, arg_min(line_no, line_no) AS line_no,
  arg_min(CAST(replace(replace(amount, '.', ''), ',', '.') AS DECIMAL(18,4)), line_no) AS value
FROM cand WHERE amount IS NOT NULL GROUP BY capture_id
