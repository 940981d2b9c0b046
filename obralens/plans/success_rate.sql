-- Successes, total and whole success percentage of every snapshot.
WITH j AS (
  SELECT file_id, from_json(content, '[{"estado":"VARCHAR","status":"VARCHAR","mes_referencia":"INTEGER","ano_referencia":"INTEGER","projeto":"VARCHAR","valor":"DOUBLE","data_extracao":"VARCHAR","message":"VARCHAR"}]') AS arr
  FROM compiled_files WHERE ends_with(path, '.json')
)
SELECT file_id, CAST(len(list_filter(coalesce(arr, []), lambda x: x.status = 'success')) AS BIGINT) AS successes,
  CAST(coalesce(len(arr), 0) AS BIGINT) AS total,
  CASE WHEN coalesce(len(arr), 0) = 0 THEN 0
       ELSE CAST(round_even(100.0 * len(list_filter(arr, lambda x: x.status = 'success')) / len(arr), 0) AS INTEGER) END AS pct
FROM j
