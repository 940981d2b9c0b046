-- Requested codes that match no publisher, per run; BR is unknown in latest mode.
WITH codes AS (
  SELECT DISTINCT run_id, mode, upper(unnest(source_ids)) AS code FROM run_requests WHERE source_ids IS NOT NULL
)
SELECT run_id, code FROM codes c
WHERE code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM publishers p WHERE p.source_id = c.code AND NOT (c.mode = 'latest' AND p.source_id = 'BR'))
