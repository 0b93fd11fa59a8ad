-- needs: clean_occupancy
SELECT property_id, count(occ_rate) AS n, avg(occ_rate) AS mean, stddev_samp(occ_rate) AS stddev, min(occ_rate) AS min,
  quantile_cont(occ_rate, 0.25) AS p25, quantile_cont(occ_rate, 0.5) AS median, quantile_cont(occ_rate, 0.75) AS p75,
  max(occ_rate) AS max, sum(is_interpolated) / count(*) AS interpolated_share
FROM clean_occupancy GROUP BY property_id
