-- needs: current_predictions_full
SELECT property_id, date_trunc('month', stay_date)::DATE AS month, count(*) AS n_nights, avg(predicted_occ) AS mean_occ,
  avg(predicted_rooms) AS mean_rooms, avg(recommended_rate) AS mean_rate,
  count(CASE WHEN rate_tier = 'premium' THEN 1 END) AS n_premium, count(CASE WHEN rate_tier = 'high' THEN 1 END) AS n_high,
  count(CASE WHEN rate_tier = 'standard' THEN 1 END) AS n_standard, count(CASE WHEN rate_tier = 'value' THEN 1 END) AS n_value,
  count(CASE WHEN rate_tier = 'promotional' THEN 1 END) AS n_promotional,
  count(CASE WHEN data_quality = 'high' THEN 1 END) AS n_quality_high, count(CASE WHEN data_quality = 'medium' THEN 1 END) AS n_quality_medium,
  count(CASE WHEN data_quality = 'low' THEN 1 END) AS n_quality_low,
  count(CASE WHEN abs(pace_adj + bob_adj) > 0.001 THEN 1 END) AS n_adjusted
FROM current_predictions_full GROUP BY ALL
