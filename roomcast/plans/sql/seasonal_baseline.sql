-- needs: clean_occupancy
SELECT property_id, month, day_of_week, sum(occ_rate::DECIMAL(24,12))::DOUBLE / count(occ_rate) AS mean_occ, count(*) AS n_nights
FROM clean_occupancy WHERE year = 2024 AND occ_rate IS NOT NULL
GROUP BY GROUPING SETS ((property_id, month, day_of_week), (property_id, day_of_week))
