-- The compiled table in the seven export columns with its period name.
WITH e AS (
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
)
SELECT source_id AS Estado, ref_month AS Mes_Referencia, ref_year AS Ano_Referencia, series AS Projeto,
  CAST(value AS DOUBLE) AS Valor, unit AS Unidade, strftime(extracted_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(extracted_at) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(microsecond(extracted_at) % 1000000 AS VARCHAR), 6, '0') END AS Data_Extracao,
  lpad(CAST(ref_year AS VARCHAR), 4, '0') || '_' || lpad(CAST(ref_month AS VARCHAR), 2, '0') AS period_name
FROM compiled
