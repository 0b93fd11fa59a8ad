-- needs: current_predictions_full, valid_decisions, decision_board
SELECT property_id, count(*) AS n_nights, count(CASE WHEN state = 'accept' THEN 1 END) AS n_accept,
  count(CASE WHEN state = 'override' THEN 1 END) AS n_override, count(CASE WHEN state = 'ignore' THEN 1 END) AS n_ignore,
  count(CASE WHEN state = 'pending' THEN 1 END) AS n_pending
FROM decision_board GROUP BY property_id
