-- needs: clean_occupancy
SELECT property_id, month, avg(occ_rate) AS mean_occ, count(*) AS n_nights
FROM clean_occupancy WHERE year = 2023 AND occ_rate IS NOT NULL
GROUP BY property_id, month HAVING avg(occ_rate) < 0.20
