-- Per bulletin: the month it was fetched for, the months that its lines name, and whether they agree.
WITH w AS (
  SELECT DISTINCT capture_id, page_no, word_ord, text, x0, top FROM pdf_words
), o AS (
  SELECT *, lag(top) OVER (PARTITION BY capture_id, page_no ORDER BY top, x0, word_ord) AS prev_top FROM w
), n AS (
  SELECT *, sum(CASE WHEN prev_top IS NULL OR top - prev_top > 3 THEN 1 ELSE 0 END)
            OVER (PARTITION BY capture_id, page_no ORDER BY top, x0, word_ord ROWS UNBOUNDED PRECEDING) AS line_no
  FROM o
), lines AS (
  SELECT capture_id, string_agg(text, ' ' ORDER BY x0, word_ord) AS line FROM n GROUP BY capture_id, page_no, line_no
  UNION ALL
  SELECT capture_id, unnest(string_split(text, chr(10))) FROM pdf_text
), found AS (
  SELECT capture_id, unnest(regexp_extract_all(lower(line),
    '\b(?:janeiro|fevereiro|março|abril|maio|junho|julho|agosto|setembro|outubro|novembro|dezembro)(?:\s*/\s*|\s+de\s+)[0-9]{4}\b')) AS m
  FROM lines
), stated AS (
  SELECT capture_id, list_sort(list(DISTINCT make_date(CAST(right(m, 4) AS INTEGER), list_position(
    ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'], left(m, 3)), 1))) AS months
  FROM found WHERE CAST(right(m, 4) AS INTEGER) >= 2000 GROUP BY capture_id
), named AS (
  SELECT capture_id, source_id, period, regexp_extract(url, '^[^?#]*/([^/?#]*)', 1) AS file,
    regexp_extract(url, '[?&]mes=([0-9]+)', 1) AS mes, regexp_extract(url, '[?&]ano=([0-9]+)', 1) AS ano
  FROM captures WHERE capture_id IN (SELECT capture_id FROM pdf_words UNION ALL SELECT capture_id FROM pdf_text)
), dated AS (
  SELECT capture_id, source_id, coalesce(period,
    TRY_CAST(regexp_replace(regexp_extract(file, '[0-9]{4}_?(0[1-9]|1[0-2])'), '^(....)_?(..)$', '\1-\2-01') AS DATE),
    TRY_CAST(ano || '-' || lpad(mes, 2, '0') || '-01' AS DATE)) AS expected
  FROM named
)
SELECT capture_id, source_id, expected, coalesce(months, []) AS stated_months,
  CASE WHEN expected IS NULL THEN 'unknown' WHEN months IS NULL THEN 'unstated'
       WHEN list_contains(months, expected) THEN 'agrees' ELSE 'differs' END AS verdict
FROM dated LEFT JOIN stated USING (capture_id)
