-- Page-1 words whose rectangle overlaps the document's value box with positive area.
WITH mb AS (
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
),
hdr AS (SELECT d.capture_id, wn.x0 AS n_x0, wn.x1 AS n_x1, wn.top AS n_top, wb.x1 AS b_x1, wa.x0 AS a_x0, wa.top AS a_top
FROM docs d
LEFT JOIN n ON n.capture_id = d.capture_id LEFT JOIN w wn ON wn.capture_id = d.capture_id AND wn.word_ord = n.n_ord
LEFT JOIN b ON b.capture_id = d.capture_id LEFT JOIN w wb ON wb.capture_id = d.capture_id AND wb.word_ord = b.b_ord
LEFT JOIN a ON a.capture_id = d.capture_id LEFT JOIN w wa ON wa.capture_id = d.capture_id AND wa.word_ord = a.a_ord), pg AS (
  SELECT capture_id, max(page_width) AS pw, max(page_height) AS ph FROM pdf_words WHERE page_no = 1 GROUP BY capture_id
), pub AS (
  SELECT c.capture_id, p.band_height FROM captures c JOIN publishers p ON p.source_id = c.source_id
  WHERE list_contains(p.value_rules, 'middle_band')
), raw AS (
  SELECT h.capture_id, h.n_x0, h.n_x1, pg.pw, pg.ph,
    least(greatest(CASE WHEN h.b_x1 IS NOT NULL AND h.b_x1 < h.n_x0 THEN (h.b_x1 + h.n_x0) / 2 ELSE h.n_x0 - 80 END, 0), pg.pw) AS l0,
    least(greatest(CASE WHEN h.a_x0 IS NOT NULL AND h.a_x0 > h.n_x1 THEN (h.n_x1 + h.a_x0) / 2 ELSE h.n_x1 + 80 END, 0), pg.pw) AS r0,
    least(greatest(h.n_top, 0), pg.ph) AS t0,
    least(greatest(h.n_top + pub.band_height, 0), pg.ph) AS b0
  FROM hdr h JOIN pub USING (capture_id) JOIN pg USING (capture_id)
  WHERE h.n_x0 IS NOT NULL
)
SELECT capture_id,
  CASE WHEN l0 >= r0 THEN least(greatest(n_x0 - 100, 0), pw) ELSE l0 END AS "left",
  t0 AS top,
  CASE WHEN l0 >= r0 THEN least(greatest(n_x1 + 100, 0), pw) ELSE r0 END AS "right",
  b0 AS bottom
FROM raw
), rb AS (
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
),
hdr AS (SELECT d.capture_id, wn.x0 AS n_x0, wn.x1 AS n_x1, wn.top AS n_top, wb.x1 AS b_x1, wa.x0 AS a_x0, wa.top AS a_top
FROM docs d
LEFT JOIN n ON n.capture_id = d.capture_id LEFT JOIN w wn ON wn.capture_id = d.capture_id AND wn.word_ord = n.n_ord
LEFT JOIN b ON b.capture_id = d.capture_id LEFT JOIN w wb ON wb.capture_id = d.capture_id AND wb.word_ord = b.b_ord
LEFT JOIN a ON a.capture_id = d.capture_id LEFT JOIN w wa ON wa.capture_id = d.capture_id AND wa.word_ord = a.a_ord), pg AS (
  SELECT capture_id, max(page_width) AS pw, max(page_height) AS ph FROM pdf_words WHERE page_no = 1 GROUP BY capture_id
), pub AS (
  SELECT c.capture_id FROM captures c JOIN publishers p ON p.source_id = c.source_id
  WHERE list_contains(p.value_rules, 'right_band')
), raw AS (
  SELECT h.capture_id, pg.pw, pg.ph,
    CASE WHEN h.a_x0 IS NOT NULL THEN (CASE WHEN h.n_x1 IS NOT NULL THEN (h.n_x1 + h.a_x0) / 2 ELSE h.a_x0 - 50 END)
         ELSE 0.65 * pg.pw END AS l0,
    CASE WHEN h.a_x0 IS NOT NULL THEN h.a_top ELSE 0.15 * pg.ph END AS t0
  FROM hdr h JOIN pub USING (capture_id) JOIN pg USING (capture_id)
)
SELECT capture_id, least(greatest(l0, 0), pw) AS "left", least(greatest(t0, 0), ph) AS top,
  pw AS "right", least(greatest(t0 + 600, 0), ph) AS bottom
FROM raw
), boxes AS (
  SELECT * FROM mb UNION ALL SELECT * FROM rb
)
SELECT DISTINCT w.capture_id, w.word_ord, w.text, w.x0, w.top
FROM pdf_words w JOIN boxes b ON b.capture_id = w.capture_id
WHERE w.page_no = 1 AND w.x0 < b."right" AND w.x1 > b."left" AND w.top < b.bottom AND w.bottom > b.top
