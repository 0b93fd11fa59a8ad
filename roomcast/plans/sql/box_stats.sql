-- needs: clean_occupancy
WITH v AS (SELECT property_id, month, occ_rate AS x FROM clean_occupancy WHERE occ_rate IS NOT NULL),
q AS (SELECT property_id, month, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT property_id, month, q1, median, q3,
  min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS whisker_low,
  max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_high,
  count(CASE WHEN x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) THEN 1 END) AS n_outliers
FROM v JOIN q USING (property_id, month) GROUP BY property_id, month, q1, median, q3
