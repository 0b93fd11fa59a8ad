-- needs: valid_decisions
SELECT property_id, position::INT AS position, decision_id, stay_date, action, recommended_rate, final_rate, override_reason, user_name, decided_at
FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY decided_at DESC, decision_id DESC) AS position
      FROM valid_decisions WHERE stay_date BETWEEN DATE '2025-06-01' AND DATE '2025-12-31')
WHERE position <= 100
