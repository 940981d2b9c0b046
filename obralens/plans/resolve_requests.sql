-- Resolved month, year and upper-cased publisher codes of every run.
WITH rr AS (
  SELECT *, (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS prev FROM run_requests
), res AS (
  SELECT run_id, mode, as_of, source_ids,
    CASE WHEN mode = 'latest' THEN NULL WHEN auto THEN month(prev) ELSE coalesce(ref_month, month(prev)) END AS target_month,
    CASE WHEN mode = 'latest' THEN NULL WHEN auto THEN year(prev) ELSE coalesce(ref_year, year(prev)) END AS target_year
  FROM rr
), res2 AS (
  SELECT *, coalesce(mode = 'latest' OR (target_month BETWEEN 1 AND 12 AND target_year BETWEEN 2000 AND 2100), false) AS valid,
    CASE WHEN source_ids IS NULL THEN NULL ELSE list_transform(source_ids, lambda c: upper(c)) END AS requested
  FROM res
)
SELECT run_id, mode, CAST(target_month AS INTEGER) AS target_month, CAST(target_year AS INTEGER) AS target_year, valid, requested
FROM res2
