WITH t AS (
  SELECT property_id, kind, trim(entry_text) AS s FROM calendar_entries
), d AS (
  SELECT property_id, kind,
    CASE WHEN regexp_matches(s, '^([0-9]{2}-[0-9]{2}-[0-9]{4})\s*to\s*([0-9]{2}-[0-9]{2}-[0-9]{4})$')
           THEN try_strptime(regexp_extract(s, '^([0-9]{2}-[0-9]{2}-[0-9]{4})', 1), '%d-%m-%Y')::DATE
         WHEN regexp_matches(s, '^([0-9]{2}-[0-9]{2}-[0-9]{4})$') THEN try_strptime(s, '%d-%m-%Y')::DATE END AS a,
    CASE WHEN regexp_matches(s, '^([0-9]{2}-[0-9]{2}-[0-9]{4})\s*to\s*([0-9]{2}-[0-9]{2}-[0-9]{4})$')
           THEN try_strptime(regexp_extract(s, '([0-9]{2}-[0-9]{2}-[0-9]{4})$', 1), '%d-%m-%Y')::DATE
         WHEN regexp_matches(s, '^([0-9]{2}-[0-9]{2}-[0-9]{4})$') THEN try_strptime(s, '%d-%m-%Y')::DATE END AS b
  FROM t
)
SELECT DISTINCT property_id, kind, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS night
FROM d WHERE a IS NOT NULL AND b IS NOT NULL AND a <= b
