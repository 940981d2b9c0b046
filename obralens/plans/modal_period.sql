-- Most frequent period among each snapshot's successes; ties go to the first seen.
WITH j AS (
  SELECT file_id, from_json(content, '[{"estado":"VARCHAR","status":"VARCHAR","mes_referencia":"INTEGER","ano_referencia":"INTEGER","projeto":"VARCHAR","valor":"DOUBLE","data_extracao":"VARCHAR","message":"VARCHAR"}]') AS arr
  FROM compiled_files WHERE ends_with(path, '.json')
), el AS (
  SELECT file_id, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS e FROM j, range(1, coalesce(len(arr), 0) + 1) AS r(i)
), per AS (
  SELECT file_id, e.ano_referencia AS y, e.mes_referencia AS m, count(*) AS n, min(pos) AS first_pos
  FROM el WHERE e.status = 'success' GROUP BY ALL
)
SELECT file_id, arg_max({'y': y, 'm': m}, (n, -first_pos)).y AS ref_year,
  arg_max({'y': y, 'm': m}, (n, -first_pos)).m AS ref_month, CAST(sum(n) AS BIGINT) AS n_success
FROM per GROUP BY file_id
