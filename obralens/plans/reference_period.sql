-- The calendar month before each run's as-of date.
SELECT run_id, CAST(month((date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE) AS INTEGER) AS ref_month, CAST(year((date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE) AS INTEGER) AS ref_year, (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS period
FROM run_requests
