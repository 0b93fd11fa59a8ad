-- needs: clean_occupancy, current_predictions_full, accuracy_rows
SELECT h.property_id, 'all' AS tier, coalesce(a.n, 0) AS n, coalesce(a.mae, 0.0) AS mae, coalesce(a.mae_pp, 0.0) AS mae_pp,
  coalesce(a.pct_in_band, 0.0) AS pct_in_band
FROM hotels h LEFT JOIN (
  SELECT property_id, count(*) AS n, round_even(avg(abs_error) * 1e4, 0) / 1e4 AS mae, round_even(avg(abs_error) * 100 * 100, 0) / 100 AS mae_pp,
    round_even(avg(CASE WHEN in_band THEN 1.0 ELSE 0.0 END) * 100 * 10, 0) / 10 AS pct_in_band
  FROM accuracy_rows GROUP BY property_id) a USING (property_id)
UNION ALL
SELECT property_id, coalesce(rate_tier, 'unknown'), count(*), round_even(avg(abs_error) * 1e4, 0) / 1e4,
  round_even(avg(abs_error) * 100 * 100, 0) / 100, round_even(avg(CASE WHEN in_band THEN 1.0 ELSE 0.0 END) * 100 * 10, 0) / 10
FROM accuracy_rows GROUP BY property_id, coalesce(rate_tier, 'unknown')
