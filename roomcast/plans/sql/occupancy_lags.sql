-- needs: clean_occupancy
SELECT property_id, stay_date, occ_rate,
  lag(occ_rate, 7) OVER w AS occ_lag_7,
  lag(occ_rate, 28) OVER w AS occ_lag_28,
  CASE WHEN count(occ_rate) OVER w7 >= 3 THEN avg(occ_rate) OVER w7 END AS occ_roll7,
  CASE WHEN count(occ_rate) OVER w7 >= 7 THEN avg(occ_rate) OVER w7 END AS occ_roll7_full,
  CASE WHEN count(occ_rate) OVER w30 >= 30 THEN avg(occ_rate) OVER w30 END AS occ_roll30_full
FROM clean_occupancy
WINDOW w AS (PARTITION BY property_id ORDER BY stay_date),
       w7 AS (PARTITION BY property_id ORDER BY stay_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY property_id ORDER BY stay_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
