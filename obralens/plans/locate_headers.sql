-- First NORMAL, BAIXO and ALTO header words in the top half of page 1.
WITH w AS (
  SELECT DISTINCT capture_id, word_ord, upper(text) AS u, x0, x1, top
  FROM pdf_words WHERE page_no = 1 AND top <= page_height / 2
), docs AS (
  SELECT DISTINCT capture_id FROM pdf_words WHERE page_no = 1
), n AS (
  SELECT capture_id, min(word_ord) AS n_ord FROM w WHERE u LIKE '%NORMAL%' GROUP BY capture_id
), b AS (
  SELECT w.capture_id, min(w.word_ord) AS b_ord FROM w LEFT JOIN n USING (capture_id)
  WHERE (u LIKE '%BAIXO%' OR u LIKE '%BA' || chr(921) || chr(935) || chr(927) || '%')
    AND (n.n_ord IS NULL OR w.word_ord <> n.n_ord)
  GROUP BY w.capture_id
), a AS (
  SELECT w.capture_id, min(w.word_ord) AS a_ord FROM w LEFT JOIN n USING (capture_id) LEFT JOIN b USING (capture_id)
  WHERE u LIKE '%ALTO%' AND (n.n_ord IS NULL OR w.word_ord <> n.n_ord) AND (b.b_ord IS NULL OR w.word_ord <> b.b_ord)
  GROUP BY w.capture_id
)
SELECT d.capture_id, wn.x0 AS n_x0, wn.x1 AS n_x1, wn.top AS n_top, wb.x1 AS b_x1, wa.x0 AS a_x0, wa.top AS a_top
FROM docs d
LEFT JOIN n ON n.capture_id = d.capture_id LEFT JOIN w wn ON wn.capture_id = d.capture_id AND wn.word_ord = n.n_ord
LEFT JOIN b ON b.capture_id = d.capture_id LEFT JOIN w wb ON wb.capture_id = d.capture_id AND wb.word_ord = b.b_ord
LEFT JOIN a ON a.capture_id = d.capture_id LEFT JOIN w wa ON wa.capture_id = d.capture_id AND wa.word_ord = a.a_ord
