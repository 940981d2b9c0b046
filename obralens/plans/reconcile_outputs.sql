-- Keys of the compiled CSV table and of the scraped table: only in one, equal or differing.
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
), e AS (
  SELECT DISTINCT batch_seq, row_seq, record_id, entry_ord, source_id, ref_month, ref_year, series, amount_text,
    unit, extracted_at, strategy FROM scraped_values
), v AS (
  SELECT *, upper(regexp_replace(source_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS code, CASE WHEN regexp_full_match(replace(replace(regexp_replace(replace(amount_text, 'R$', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '.', ''), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(replace(regexp_replace(replace(amount_text, 'R$', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '.', ''), ',', '.') AS DECIMAL(18,4)) END AS value FROM e
), rec AS (
  SELECT record_id, arg_min({'c': code}, entry_ord).c AS code,
    (CASE WHEN bool_and(coalesce(regexp_full_match(code, '[A-Z]{2}'), false)) THEN 0 ELSE 1 END)
    + (CASE WHEN bool_and(coalesce(ref_month BETWEEN 1 AND 12, false)) THEN 0 ELSE 1 END)
    + (CASE WHEN bool_and(coalesce(ref_year >= 2000, false)) THEN 0 ELSE 1 END)
    + (CASE WHEN count(*) > 0 AND bool_and(series IS NOT NULL AND series <> '') THEN 0 ELSE 1 END)
    + (CASE WHEN bool_and(coalesce(value > 0, false)) THEN 0 ELSE 1 END) AS n_reasons
  FROM v GROUP BY record_id
), flat AS (
  SELECT v.row_seq, v.record_id, v.entry_ord, v.code AS source_id, v.ref_month, v.ref_year,
    make_date(v.ref_year, v.ref_month, 1) AS period, v.series, v.value, coalesce(v.unit, 'R$/m²') AS unit,
    v.extracted_at, v.batch_seq
  FROM v JOIN rec USING (record_id) WHERE rec.n_reasons = 0
), compiled AS (
  SELECT source_id, ref_month, ref_year, series,
    arg_max(value, (batch_seq, row_seq)) AS value, arg_max(unit, (batch_seq, row_seq)) AS unit,
    arg_max(extracted_at, (batch_seq, row_seq)) AS extracted_at,
    max((batch_seq, row_seq)) AS arrival
  FROM flat GROUP BY source_id, ref_month, ref_year, series
), lft AS (
  SELECT source_id, ref_month, ref_year, series, r.v AS compiled_value FROM dedup
), rgt AS (
  SELECT source_id, ref_month, ref_year, series, value AS scraped_value FROM compiled
)
SELECT coalesce(lft.source_id, rgt.source_id) AS source_id, coalesce(lft.ref_month, rgt.ref_month) AS ref_month,
  coalesce(lft.ref_year, rgt.ref_year) AS ref_year, coalesce(lft.series, rgt.series) AS series,
  CASE WHEN rgt.source_id IS NULL THEN 'compiled_only' WHEN lft.source_id IS NULL THEN 'scraped_only'
       WHEN CAST(lft.compiled_value AS DECIMAL(18,4)) = rgt.scraped_value THEN 'equal' ELSE 'differs' END AS side,
  lft.compiled_value, CAST(rgt.scraped_value AS DOUBLE) AS scraped_value
FROM lft FULL OUTER JOIN rgt ON lft.source_id = rgt.source_id AND lft.ref_month = rgt.ref_month
  AND lft.ref_year = rgt.ref_year AND lft.series = rgt.series
