SELECT property_id, lower(trim(season)) AS season, upper(trim(room_type)) AS room_type, weekday,
  max(CASE WHEN regexp_matches(regexp_replace(rate_text, '[£,\s]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
           THEN regexp_replace(rate_text, '[£,\s]', '', 'g')::DOUBLE END) AS floor_rate
FROM rate_cards
WHERE upper(trim(room_type)) IN ('DB', 'DB_SB', 'EXEC', 'TB')
GROUP BY ALL
