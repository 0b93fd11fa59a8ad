-- needs: valid_decisions, clean_occupancy
WITH l AS (SELECT * FROM valid_decisions QUALIFY row_number() OVER (PARTITION BY property_id, stay_date ORDER BY decided_at DESC, decision_id DESC) = 1),
seen AS (
  SELECT l.property_id, l.stay_date, f.predicted_occ FROM l JOIN published_forecasts f USING (property_id, stay_date) JOIN model_runs r USING (run_id)
  WHERE r.promoted AND r.trained_at <= l.decided_at
  QUALIFY row_number() OVER (PARTITION BY l.property_id, l.stay_date ORDER BY r.trained_at DESC, run_id DESC, f.forecast_id) = 1)
SELECT l.property_id, l.action, count(*) AS n_decided, avg(l.final_rate / nullif(l.recommended_rate, 0) - 1) AS rate_change,
       count(s.predicted_occ + o.occ_rate) AS n_compared, avg(s.predicted_occ) FILTER (WHERE o.occ_rate IS NOT NULL) AS forecast_occ,
       avg(o.occ_rate) FILTER (WHERE s.predicted_occ IS NOT NULL) AS actual_occ,
       avg(CASE WHEN o.occ_rate > s.predicted_occ THEN 1.0 ELSE 0.0 END) FILTER (WHERE s.predicted_occ + o.occ_rate IS NOT NULL) AS fuller_share
FROM l LEFT JOIN seen s USING (property_id, stay_date) LEFT JOIN clean_occupancy o USING (property_id, stay_date)
GROUP BY l.property_id, l.action
