-- needs: current_predictions_full, valid_decisions
WITH l AS (
  SELECT * FROM valid_decisions QUALIFY row_number() OVER (PARTITION BY property_id, stay_date ORDER BY decided_at DESC, decision_id DESC) = 1
)
SELECT c.property_id, c.stay_date, c.recommended_rate, coalesce(l.action, 'pending') AS state, l.decision_id, l.final_rate, l.decided_at
FROM current_predictions_full c LEFT JOIN l USING (property_id, stay_date)
