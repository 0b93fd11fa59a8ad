-- needs: floor_calendar
SELECT property_id, coalesce(season, 'none') AS season, min(floor_price) AS min_floor, max(floor_price) AS max_floor,
  avg(floor_price) AS mean_floor, count(*) AS n_nights
FROM floor_calendar GROUP BY ALL
