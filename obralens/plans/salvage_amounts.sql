-- Every distinct scraped amount read leniently: the first unsigned number left after cleaning.
WITH s AS (SELECT DISTINCT row_seq, amount_text FROM scraped_values)
SELECT row_seq, TRY_CAST(nullif(regexp_extract(replace(replace(regexp_replace(replace(amount_text, 'R$', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '.', ''), ',', '.'), '[0-9]+(\.[0-9]+)?', 0), '') AS DECIMAL(18,4)) AS value FROM s
