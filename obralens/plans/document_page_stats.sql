-- Pages, words and reading-order lines of every bulletin.
WITH w AS (
  SELECT DISTINCT capture_id, page_no, word_ord, x0, top FROM pdf_words
), o AS (
  SELECT *, lag(top) OVER (PARTITION BY capture_id, page_no ORDER BY top, x0, word_ord) AS prev_top FROM w
), per_doc AS (
  SELECT capture_id, count(DISTINCT page_no) AS n_pages, count(*) AS n_words,
    sum(CASE WHEN prev_top IS NULL OR top - prev_top > 3 THEN 1 ELSE 0 END) AS n_lines,
    max(page_no) AS max_page
  FROM o GROUP BY capture_id
)
SELECT capture_id, n_pages, n_words, CAST(n_lines AS BIGINT) AS n_lines, CAST(max_page AS INTEGER) AS max_page FROM per_doc
