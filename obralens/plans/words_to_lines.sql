-- Reading-order lines of every bulletin page: a word opens a new line when its
-- top lies more than 3 points below the previous word's top.
WITH w AS (
  SELECT DISTINCT capture_id, page_no, word_ord, text, x0, top FROM pdf_words
), o AS (
  SELECT *, lag(top) OVER (PARTITION BY capture_id, page_no ORDER BY top, x0, word_ord) AS prev_top FROM w
), l AS (
  SELECT *, sum(CASE WHEN prev_top IS NULL OR top - prev_top > 3 THEN 1 ELSE 0 END)
            OVER (PARTITION BY capture_id, page_no ORDER BY top, x0, word_ord ROWS UNBOUNDED PRECEDING) AS line_no
  FROM o
)
SELECT capture_id, page_no, CAST(line_no AS INTEGER) AS line_no, min(top) AS top,
       string_agg(text, ' ' ORDER BY x0, word_ord) AS text
FROM l GROUP BY capture_id, page_no, line_no
