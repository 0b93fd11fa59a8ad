-- needs: clean_occupancy
SELECT property_id, month, weekend_occ, weekday_occ, weekend_occ - weekday_occ AS premium FROM (
  SELECT property_id, month,
    avg(CASE WHEN is_weekend = 1 THEN occ_rate END) AS weekend_occ, avg(CASE WHEN is_weekend = 0 THEN occ_rate END) AS weekday_occ
  FROM clean_occupancy WHERE occ_rate IS NOT NULL
  GROUP BY GROUPING SETS ((property_id, month), (property_id)))
