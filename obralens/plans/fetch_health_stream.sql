-- Fetches, failures, timeouts and documents per publisher and month of fetching.
SELECT source_id, date_trunc('month', fetched_at)::DATE AS fetch_month, count(*) AS n_captures,
  count(*) FILTER (WHERE http_status <> 200 OR fetch_error IS NOT NULL) AS n_errors,
  count(*) FILTER (WHERE http_status = 0) AS n_timeouts,
  count(*) FILTER (WHERE coalesce(contains(lower(content_type), 'application/pdf'), false)) AS n_documents
FROM captures GROUP BY ALL
