-- Captures whose file name names a bulletin, with the publisher and month it names.
WITH n AS (
  SELECT capture_id, source_id AS cap_sid, period AS cap_period,
    regexp_extract(split_part(url, '?', 1), '[^/]*$', 0) AS file_name FROM captures
), m AS (
  SELECT *,
    CASE WHEN regexp_full_match(file_name, 'cub_[a-z]{2}_[0-9]{4}_(0[1-9]|1[0-2])\.pdf') THEN upper(substr(file_name, 5, 2))
         WHEN regexp_full_match(file_name, 'incc_[0-9]{4}_(0[1-9]|1[0-2])\.pdf') THEN 'BR' END AS sid,
    CASE WHEN regexp_full_match(file_name, 'cub_[a-z]{2}_[0-9]{4}_(0[1-9]|1[0-2])\.pdf')
           THEN make_date(CAST(substr(file_name, 8, 4) AS INTEGER), CAST(substr(file_name, 13, 2) AS INTEGER), 1)
         WHEN regexp_full_match(file_name, 'incc_[0-9]{4}_(0[1-9]|1[0-2])\.pdf')
           THEN make_date(CAST(substr(file_name, 6, 4) AS INTEGER), CAST(substr(file_name, 11, 2) AS INTEGER), 1) END AS per
  FROM n
)
SELECT capture_id, file_name, sid AS source_id, per AS period,
  coalesce(cap_sid = sid AND cap_period = per, false) AS name_matches_capture
FROM m WHERE sid IS NOT NULL
