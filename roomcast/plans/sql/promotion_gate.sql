WITH r AS (SELECT * FROM model_runs WHERE stage2_regime = 'annual'),
i AS (
  SELECT r.run_id, arg_max(p.run_id, (p.trained_at, p.run_id)) AS inc
  FROM r LEFT JOIN r p ON p.promoted AND (p.trained_at < r.trained_at OR (p.trained_at = r.trained_at AND p.run_id < r.run_id))
  GROUP BY r.run_id
)
SELECT r.run_id, r.trained_at, i.inc AS incumbent_run_id, r.mae_operational, p.mae_operational AS incumbent_mae,
  (r.mae_operational IS NULL OR i.inc IS NULL OR p.mae_operational IS NULL OR r.mae_operational <= p.mae_operational + 0.02) AS promote
FROM r JOIN i USING (run_id) LEFT JOIN r p ON p.run_id = i.inc
