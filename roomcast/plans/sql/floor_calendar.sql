-- needs: expand_calendar, clean_rate_card
WITH n AS (
  SELECT property_id, unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS night FROM hotels
), s AS (
  SELECT property_id, night, max(CASE WHEN kind = 'season_low' THEN 1 ELSE 0 END) AS in_low,
         max(CASE WHEN kind = 'season_high' THEN 1 ELSE 0 END) AS in_high
  FROM expand_calendar WHERE kind IN ('season_low', 'season_high') GROUP BY ALL
), r AS (
  SELECT property_id, weekday, max(CASE WHEN season = 'low' THEN floor_rate END) AS low_rate,
         max(CASE WHEN season = 'high' THEN floor_rate END) AS high_rate
  FROM clean_rate_card WHERE room_type = 'DB' GROUP BY ALL
), j AS (
  SELECT n.property_id, n.night, dayname(n.night) AS dow,
    CASE WHEN s.in_low = 1 THEN 'low' WHEN s.in_high = 1 THEN 'high' END AS season, r.low_rate, r.high_rate
  FROM n LEFT JOIN s USING (property_id, night) LEFT JOIN r ON r.property_id = n.property_id AND r.weekday = dayname(n.night)
)
SELECT property_id, night, dow, season,
  coalesce(CASE WHEN season = 'high' THEN high_rate ELSE low_rate END, low_rate) AS floor_price,
  CASE WHEN season IS NULL OR (CASE WHEN season = 'high' THEN high_rate ELSE low_rate END IS NULL AND low_rate IS NOT NULL) THEN 1 ELSE 0 END AS is_fallback,
  year(night)::INT AS year, month(night)::INT AS month,
  CASE WHEN isodow(night) >= 5 THEN 1 ELSE 0 END AS is_weekend
FROM j
