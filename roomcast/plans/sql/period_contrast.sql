-- needs: clean_occupancy
SELECT *, mean_after - mean_before AS diff FROM (
  SELECT property_id,
    count(CASE WHEN stay_date < DATE '2025-01-01' THEN 1 END) AS n_before,
    avg(CASE WHEN stay_date < DATE '2025-01-01' THEN occ_rate END) AS mean_before,
    count(CASE WHEN stay_date >= DATE '2025-01-01' THEN 1 END) AS n_after,
    avg(CASE WHEN stay_date >= DATE '2025-01-01' THEN occ_rate END) AS mean_after
  FROM clean_occupancy WHERE occ_rate IS NOT NULL GROUP BY property_id)
