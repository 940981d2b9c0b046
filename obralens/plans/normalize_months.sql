-- Month number and name of every distinct digit-free word of the bulletins.
WITH t AS (
  SELECT DISTINCT text FROM pdf_words WHERE NOT regexp_matches(text, '[0-9]')
), m AS (
  SELECT text, list_position(['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto',
                              'setembro', 'outubro', 'novembro', 'dezembro'],
                             lower(regexp_replace(text, '^[\s\x{00A0}\x{2007}\x{202F}\p{Z}]+|[\s\x{00A0}\x{2007}\x{202F}\p{Z}]+$', '', 'g'))) AS month
  FROM t
)
SELECT text, CAST(month AS INTEGER) AS month,
  coalesce(['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto',
            'setembro', 'outubro', 'novembro', 'dezembro'][month], '') AS name
FROM m
