-- needs: current_predictions_full, clean_budget
SELECT f.property_id, f.month, f.forecast_occ, b.budget_occ, f.forecast_occ - b.budget_occ AS gap
FROM (SELECT property_id, date_trunc('month', stay_date)::DATE AS month, avg(predicted_occ) AS forecast_occ FROM current_predictions_full GROUP BY ALL) f
JOIN (SELECT property_id, date_trunc('month', target_date)::DATE AS month, avg(b_occ) AS budget_occ FROM clean_budget GROUP BY ALL) b
USING (property_id, month)
