-- needs: clean_rate_card
SELECT property_id, room_type, season,
  max(floor_rate) FILTER (WHERE weekday = 'Monday') AS mon, max(floor_rate) FILTER (WHERE weekday = 'Tuesday') AS tue,
  max(floor_rate) FILTER (WHERE weekday = 'Wednesday') AS wed, max(floor_rate) FILTER (WHERE weekday = 'Thursday') AS thu,
  max(floor_rate) FILTER (WHERE weekday = 'Friday') AS fri, max(floor_rate) FILTER (WHERE weekday = 'Saturday') AS sat,
  max(floor_rate) FILTER (WHERE weekday = 'Sunday') AS sun
FROM clean_rate_card GROUP BY ALL
