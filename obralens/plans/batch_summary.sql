-- Records seen, accepted and rejected, and rows added, per arrival batch.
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
), rb AS (
  SELECT DISTINCT batch_seq, record_id FROM e
), fr AS (
  SELECT batch_seq, count(DISTINCT row_seq) AS n_rows FROM flat GROUP BY batch_seq
)
SELECT rb.batch_seq, count(DISTINCT rb.record_id) AS n_records,
  count(DISTINCT rb.record_id) FILTER (WHERE rec.n_reasons = 0) AS n_valid,
  count(DISTINCT rb.record_id) - count(DISTINCT rb.record_id) FILTER (WHERE rec.n_reasons = 0) AS n_rejected,
  coalesce(any_value(fr.n_rows), 0) AS n_rows
FROM rb JOIN rec USING (record_id) LEFT JOIN fr ON fr.batch_seq = rb.batch_seq GROUP BY rb.batch_seq
