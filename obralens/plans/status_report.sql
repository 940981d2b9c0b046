-- Every snapshot result, sorted by publisher, with value and period or a short note.
WITH j AS (
  SELECT file_id, from_json(content, '[{"estado":"VARCHAR","status":"VARCHAR","mes_referencia":"INTEGER","ano_referencia":"INTEGER","projeto":"VARCHAR","valor":"DOUBLE","data_extracao":"VARCHAR","message":"VARCHAR"}]') AS arr
  FROM compiled_files WHERE ends_with(path, '.json')
), el AS (
  SELECT file_id, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS e FROM j, range(1, coalesce(len(arr), 0) + 1) AS r(i)
)
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY e.estado NULLS FIRST, pos) AS INTEGER) AS ordinal,
  e.estado AS estado, e.status AS status,
  CASE WHEN e.status = 'success' THEN e.valor END AS value,
  CASE WHEN e.status = 'success' THEN lpad(CAST(e.mes_referencia AS VARCHAR), 2, '0') || '/' || lpad(CAST(e.ano_referencia AS VARCHAR), 4, '0') END AS period,
  substr(e.message, 1, 30) AS note
FROM el
