-- needs: current_predictions_full
SELECT property_id, count(*) AS n_nights, avg(predicted_occ) AS mean_occ, avg(coalesce(recommended_rate, 0.0)) AS mean_rate,
  count(CASE WHEN rate_tier IN ('high', 'premium') THEN 1 END) AS n_strong, count(CASE WHEN is_local_event = 1 THEN 1 END) AS n_event
FROM current_predictions_full WHERE stay_date BETWEEN DATE '2025-10-15' AND DATE '2025-12-31' GROUP BY property_id
