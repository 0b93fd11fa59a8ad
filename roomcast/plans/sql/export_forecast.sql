-- needs: current_predictions_full
SELECT property_id, stay_date, strftime(stay_date, '%a') AS weekday,
  CASE WHEN predicted_occ IS NOT NULL THEN printf('%.2f', round_even(predicted_occ * 100 * 100, 0) / 100) END AS occ_pct,
  CASE WHEN occ_low IS NOT NULL THEN printf('%.2f', round_even(occ_low * 100 * 100, 0) / 100) END AS low_pct,
  CASE WHEN occ_high IS NOT NULL THEN printf('%.2f', round_even(occ_high * 100 * 100, 0) / 100) END AS high_pct,
  CASE WHEN recommended_rate IS NOT NULL THEN printf('%.2f', round_even(recommended_rate * 100, 0) / 100) END AS rate,
  rate_tier, data_quality
FROM current_predictions_full
