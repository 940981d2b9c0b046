-- Fetch coverage of every publisher and requested month.
SELECT source_id, period, count(DISTINCT run_id) AS n_runs, count(*) AS n_captures,
  count(*) FILTER (WHERE http_status <> 200 OR fetch_error IS NOT NULL) AS n_errors,
  count(*) FILTER (WHERE coalesce(contains(lower(content_type), 'application/pdf'), false)) AS n_documents,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM captures WHERE period IS NOT NULL GROUP BY source_id, period
