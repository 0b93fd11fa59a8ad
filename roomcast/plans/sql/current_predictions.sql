-- needs: current_predictions_full
SELECT property_id, run_id, forecast_id, stay_date, days_ahead, predicted_occ, predicted_rooms, occ_low, occ_high,
  recommended_rate, rate_tier, pace_gap, is_bank_holiday, is_local_event, data_quality
FROM current_predictions_full
