-- Last arrival per compiled key across every compiled CSV file.
WITH f AS (
  SELECT file_id, modified_at, path, string_split(content, chr(10)) AS parts FROM compiled_files WHERE ends_with(path, '.csv')
), l AS (
  SELECT file_id, modified_at, CAST(i AS INTEGER) AS line_no, regexp_replace(parts[i], '\r$', '') AS line
  FROM f, range(1, len(parts) + 1) AS r(i)
), firsts AS (
  SELECT file_id, regexp_replace(line, '^\x{FEFF}', '') AS first_line FROM l WHERE line_no = 1
), hdr AS (
  SELECT file_id FROM firsts WHERE first_line = 'Estado,Mes_Referencia,Ano_Referencia,Projeto,Valor,Unidade,Data_Extracao'
), cand AS (
  SELECT l.*, string_split(line, ',') AS fs FROM l JOIN hdr USING (file_id)
  WHERE line_no > 1 AND line <> '' AND line <> 'Estado,Mes_Referencia,Ano_Referencia,Projeto,Valor,Unidade,Data_Extracao'
), good AS (
  SELECT file_id, modified_at, line_no, fs[1] AS source_id, CAST(fs[2] AS INTEGER) AS ref_month,
    CAST(fs[3] AS INTEGER) AS ref_year, fs[4] AS series, CAST(fs[5] AS DOUBLE) AS value, fs[6] AS unit,
    CAST(replace(fs[7], 'T', ' ') AS TIMESTAMP) AS extracted_at
  FROM cand
  WHERE len(fs) = 7 AND regexp_full_match(fs[1], '[A-Za-z]{2}')
    AND regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS INTEGER) BETWEEN 1 AND 12
    AND regexp_full_match(fs[3], '[+-]?[0-9]+') AND TRY_CAST(fs[3] AS INTEGER) >= 2000
    AND fs[4] <> ''
    AND regexp_full_match(fs[5], '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(fs[5] AS DOUBLE) > 0
    AND regexp_full_match(fs[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(fs[7], 'T', ' ') AS TIMESTAMP) IS NOT NULL
), dedup AS (
  SELECT source_id, ref_month, ref_year, series,
    arg_max({'v': value, 'u': unit, 'x': extracted_at, 'f': file_id, 'l': line_no}, (modified_at, file_id, line_no)) AS r
  FROM good GROUP BY source_id, ref_month, ref_year, series
)
SELECT source_id, ref_month, ref_year, series, r.v AS value, r.u AS unit, r.x AS extracted_at, r.f AS file_id,
  r.l AS line_no
FROM dedup
