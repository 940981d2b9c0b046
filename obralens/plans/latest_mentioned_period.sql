-- Greatest period mentioned with a full month name on each discovery page.
WITH pages AS (
  SELECT capture_id, regexp_replace(regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g'),
                                    '<[^>]*>', ' ', 'g') AS t
  FROM captures WHERE html IS NOT NULL
), found AS (
  SELECT capture_id, regexp_extract_all(t, '\b([A-Za-zÀ-ú]+)\s*/\s*([0-9]{4})\b', 0) AS ms,
    regexp_extract_all(t, '\b([A-Za-zÀ-ú]+)\s*/\s*([0-9]{4})\b', 1) AS ws,
    regexp_extract_all(t, '\b([A-Za-zÀ-ú]+)\s*/\s*([0-9]{4})\b', 2) AS ys
  FROM pages
), each AS (
  SELECT capture_id, i AS pos, lower(regexp_replace(ms[i], '\s', '', 'g')) AS k, ws[i] AS word, CAST(ys[i] AS INTEGER) AS year
  FROM found, range(1, len(ms) + 1) AS r(i)
), dist AS (
  SELECT capture_id, k, min(pos) AS first_pos, arg_min(word, pos) AS word, arg_min(year, pos) AS year FROM each GROUP BY ALL
), mentions AS (
  SELECT capture_id, CAST(row_number() OVER (PARTITION BY capture_id ORDER BY first_pos) AS INTEGER) AS ordinal, word, year,
    CAST(nullif(list_position(['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro'], lower(word)), 0) AS INTEGER) AS month
  FROM dist
)
SELECT m.capture_id, max(make_date(m.year, m.month, 1)) AS period
FROM mentions m JOIN captures c ON c.capture_id = m.capture_id JOIN publishers p ON p.source_id = c.source_id
WHERE p.latest_rule = 'mentions' AND m.month IS NOT NULL
GROUP BY m.capture_id
