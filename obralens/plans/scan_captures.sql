-- Error flag, reason, document and page flags of every capture.
SELECT capture_id, source_id, period,
  (http_status <> 200 OR fetch_error IS NOT NULL) AS is_error,
  CASE WHEN fetch_error IS NOT NULL OR http_status = 0 THEN 'fetch_error'
       WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR) END AS reason,
  coalesce(contains(lower(content_type), 'application/pdf'), false) AS is_document,
  (html IS NOT NULL AND html <> '') AS has_html
FROM captures
