-- needs: clean_occupancy
SELECT property_id, day_of_week,
  avg(occ_rate) FILTER (WHERE month = 1) AS m01, avg(occ_rate) FILTER (WHERE month = 2) AS m02,
  avg(occ_rate) FILTER (WHERE month = 3) AS m03, avg(occ_rate) FILTER (WHERE month = 4) AS m04,
  avg(occ_rate) FILTER (WHERE month = 5) AS m05, avg(occ_rate) FILTER (WHERE month = 6) AS m06,
  avg(occ_rate) FILTER (WHERE month = 7) AS m07, avg(occ_rate) FILTER (WHERE month = 8) AS m08,
  avg(occ_rate) FILTER (WHERE month = 9) AS m09, avg(occ_rate) FILTER (WHERE month = 10) AS m10,
  avg(occ_rate) FILTER (WHERE month = 11) AS m11, avg(occ_rate) FILTER (WHERE month = 12) AS m12
FROM clean_occupancy WHERE occ_rate IS NOT NULL GROUP BY property_id, day_of_week
