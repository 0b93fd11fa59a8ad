-- needs: clean_occupancy, clean_pickup
SELECT property_id, band, avg(pickup_velocity) AS mean_velocity,
  count(CASE WHEN pace_gap > 0 THEN 1 END) / count(*) AS share_ahead,
  count(CASE WHEN pace_gap < 0 THEN 1 END) / count(*) AS share_behind, count(*) AS n_rows
FROM (SELECT *, CASE WHEN days_ahead > 0 AND days_ahead <= 7 THEN '0-7' WHEN days_ahead > 7 AND days_ahead <= 14 THEN '7-14'
   WHEN days_ahead > 14 AND days_ahead <= 30 THEN '14-30' WHEN days_ahead > 30 AND days_ahead <= 60 THEN '30-60'
   WHEN days_ahead > 60 AND days_ahead <= 90 THEN '60-90' WHEN days_ahead > 90 AND days_ahead <= 999 THEN '90-999' END AS band
   FROM clean_pickup) WHERE band IS NOT NULL GROUP BY ALL
