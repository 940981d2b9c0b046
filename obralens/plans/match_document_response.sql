-- Document-response publishers: a PDF answer means the month is published.
SELECT c.capture_id, c.source_id, c.period,
  coalesce(contains(lower(c.content_type), 'application/pdf'), false) AS published,
  CASE WHEN c.http_status = 0 OR c.fetch_error IS NOT NULL THEN 'fetch_error' END AS reason
FROM captures c JOIN publishers p ON p.source_id = c.source_id
WHERE p.availability_rule = 'document_response'
