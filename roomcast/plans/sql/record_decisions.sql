-- needs: current_predictions_full, valid_decisions
SELECT d.decision_id, d.property_id, d.stay_date, c.forecast_id AS prediction_id, d.recommended_rate, d.final_rate, d.action,
  d.override_reason, d.user_name, d.decided_at
FROM valid_decisions d LEFT JOIN current_predictions_full c USING (property_id, stay_date)
