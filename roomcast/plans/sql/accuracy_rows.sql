-- needs: clean_occupancy, current_predictions_full
SELECT c.property_id, c.stay_date, o.occ_rate AS actual_occ, c.predicted_occ, c.occ_low, c.occ_high, c.rate_tier,
  o.occ_rate - c.predicted_occ AS error, abs(o.occ_rate - c.predicted_occ) AS abs_error,
  coalesce(o.occ_rate BETWEEN c.occ_low AND c.occ_high, false) AS in_band
FROM current_predictions_full c JOIN clean_occupancy o USING (property_id, stay_date)
WHERE o.occ_rate IS NOT NULL
