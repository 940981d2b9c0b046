-- Every price of every bulletin: a building-type label with the amount after it.
-- Layout bulletins take the finish standard from the column header above the amount,
-- line bulletins from the label's initial or from the latest heading.
WITH w AS (
  SELECT DISTINCT capture_id, word_ord, text, x0, x1, top, page_height FROM pdf_words WHERE page_no = 1
), o AS (
  SELECT *, lag(top) OVER (PARTITION BY capture_id ORDER BY top, x0, word_ord) AS prev_top FROM w
), l AS (
  SELECT *, sum(CASE WHEN prev_top IS NULL OR top - prev_top > 3 THEN 1 ELSE 0 END)
            OVER (PARTITION BY capture_id ORDER BY top, x0, word_ord ROWS UNBOUNDED PRECEDING) AS line_no
  FROM o
), n AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id, line_no ORDER BY x0, word_ord) AS place FROM l
), p AS (
  SELECT a.capture_id, a.line_no, a.text AS label, b.text AS amount, b.x0, b.x1,
         row_number() OVER (PARTITION BY a.capture_id, a.line_no ORDER BY a.place) AS ordinal
  FROM n a JOIN n b ON b.capture_id = a.capture_id AND b.line_no = a.line_no AND b.place = a.place + 1
  WHERE regexp_full_match(a.text, '((r|pp|csl|cal)[\s-]*[0-9]+|pis|gi)([\s-]*[bna])?', 'i')
    AND regexp_full_match(b.text, '\d{1,3}(\.\d{3})*,\d{2}')
), marks AS (
  SELECT capture_id, word_ord, x0, x1, upper(text) AS u FROM w WHERE top <= page_height / 2
), nh AS (
  SELECT capture_id, min(word_ord) AS word_ord, 'NORMAL' AS name FROM marks WHERE u LIKE '%NORMAL%' GROUP BY capture_id
), bh AS (
  SELECT capture_id, min(word_ord) AS word_ord, 'BAIXO' AS name FROM marks
  WHERE (u LIKE '%BAIXO%' OR u LIKE '%BA' || chr(921) || chr(935) || chr(927) || '%')
    AND (capture_id, word_ord) NOT IN (SELECT (capture_id, word_ord) FROM nh) GROUP BY capture_id
), ah AS (
  SELECT capture_id, min(word_ord) AS word_ord, 'ALTO' AS name FROM marks
  WHERE u LIKE '%ALTO%' AND (capture_id, word_ord) NOT IN (SELECT (capture_id, word_ord) FROM nh UNION ALL SELECT (capture_id, word_ord) FROM bh)
  GROUP BY capture_id
), h AS (
  SELECT capture_id, name, x0, x1 FROM (FROM nh UNION ALL FROM bh UNION ALL FROM ah) JOIN marks USING (capture_id, word_ord)
), over_amount AS (
  SELECT p.capture_id, p.line_no, p.ordinal, arg_max(h.name, (least(h.x1, p.x1) - greatest(h.x0, p.x0), -h.x0)) AS standard
  FROM p JOIN h ON h.capture_id = p.capture_id AND least(h.x1, p.x1) > greatest(h.x0, p.x0) GROUP BY ALL
), pages AS (
  SELECT DISTINCT capture_id, page_no, string_split(text, chr(10)) AS parts FROM pdf_text WHERE text <> ''
), t AS (
  SELECT capture_id, page_no, i AS line_no, regexp_replace(parts[i], '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS line
  FROM pages, range(1, len(parts) + 1) AS r(i)
), headed AS (
  SELECT *, last_value(upper(nullif(regexp_extract(line, '.*Padrão +(Baixo|Normal|Alto)', 1), '')) IGNORE NULLS)
            OVER (PARTITION BY capture_id ORDER BY page_no, line_no ROWS UNBOUNDED PRECEDING) AS heading,
         regexp_extract(line, '^((?:(?:r|pp|csl|cal)[\s-]*[0-9]+|pis|gi))(?:[\s-]*([bna]))?\s+(\d{1,3}(?:\.\d{3})*,\d{2})',
                        ['label', 'initial', 'amount'], 'i') AS f
  FROM t
), both_kinds AS (
  SELECT capture_id, 'words' AS origin, 1 AS page_no, line_no, ordinal, label, standard, amount
  FROM p LEFT JOIN over_amount USING (capture_id, line_no, ordinal)
  UNION ALL
  SELECT capture_id, 'text', page_no, line_no, 1, f.label,
         CASE upper(f.initial) WHEN 'B' THEN 'BAIXO' WHEN 'N' THEN 'NORMAL' WHEN 'A' THEN 'ALTO' ELSE heading END, f.amount
  FROM headed WHERE f.amount <> ''
)
SELECT capture_id, origin, page_no, line_no, ordinal,
  upper(concat_ws('-', regexp_extract(label, '^[A-Za-z]+'), nullif(regexp_extract(label, '[0-9]+'), ''))) AS series,
  standard, CAST(replace(replace(amount, '.', ''), ',', '.') AS DECIMAL(18,4)) AS value
FROM both_kinds
