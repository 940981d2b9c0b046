-- Publishers each valid run works on; no list means all, and latest mode never takes BR.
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
), codes AS (
  SELECT run_id, mode, unnest(requested) AS code FROM res2 WHERE valid AND len(requested) > 0
)
SELECT DISTINCT r.run_id, p.source_id, p.source_ord
FROM res2 r JOIN publishers p ON (r.requested IS NULL OR len(r.requested) = 0)
WHERE r.valid AND NOT (r.mode = 'latest' AND p.source_id = 'BR')
UNION
SELECT DISTINCT c.run_id, p.source_id, p.source_ord
FROM codes c JOIN publishers p ON p.source_id = c.code
WHERE NOT (c.mode = 'latest' AND p.source_id = 'BR')
