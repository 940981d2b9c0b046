-- Legacy single-source CSV rows and successful snapshot results in the compiled row layout.
WITH f AS (
  SELECT file_id, modified_at, path, string_split(content, chr(10)) AS parts FROM compiled_files WHERE ends_with(path, '.csv')
), l AS (
  SELECT file_id, modified_at, CAST(i AS INTEGER) AS line_no, regexp_replace(parts[i], '\r$', '') AS line
  FROM f, range(1, len(parts) + 1) AS r(i)
), firsts AS (
  SELECT file_id, regexp_replace(line, '^\x{FEFF}', '') AS first_line FROM l WHERE line_no = 1
), leg AS (
  SELECT l.file_id, l.line_no, string_split(l.line, ',') AS fs FROM l JOIN firsts USING (file_id)
  WHERE firsts.first_line = 'Estado,Mes,Ano,Data_Extracao,Projeto,Valor,Unidade' AND l.line_no > 1 AND l.line <> ''
), j AS (
  SELECT file_id, from_json(content, '[{"estado":"VARCHAR","status":"VARCHAR","mes_referencia":"INTEGER","ano_referencia":"INTEGER","projeto":"VARCHAR","valor":"DOUBLE","data_extracao":"VARCHAR","message":"VARCHAR"}]') AS arr
  FROM compiled_files WHERE ends_with(path, '.json')
), el AS (
  SELECT file_id, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS e FROM j, range(1, coalesce(len(arr), 0) + 1) AS r(i)
), rows AS (
  SELECT file_id, line_no AS ordinal, fs[1] AS source_id, TRY_CAST(fs[2] AS INTEGER) AS ref_month,
    TRY_CAST(fs[3] AS INTEGER) AS ref_year, fs[5] AS series, TRY_CAST(fs[6] AS DOUBLE) AS value, fs[7] AS unit,
    TRY_CAST(replace(fs[4], 'T', ' ') AS TIMESTAMP) AS extracted_at
  FROM leg
  UNION ALL
  SELECT file_id, pos, e.estado, e.mes_referencia, e.ano_referencia, e.projeto, e.valor, 'R$/m²',
    TRY_CAST(replace(e.data_extracao, 'T', ' ') AS TIMESTAMP)
  FROM el WHERE e.status = 'success'
)
SELECT * FROM rows WHERE value IS NOT NULL AND series IS NOT NULL AND series <> ''
