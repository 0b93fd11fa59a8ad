SELECT run_id, trained_at, stage2_regime, promoted, mae_operational, features FROM model_runs WHERE trained_at < TIMESTAMP '2025-09-01'
UNION ALL
SELECT run_id, trained_at, stage2_regime, promoted, mae_operational, features FROM model_runs n
WHERE run_id NOT IN (SELECT run_id FROM model_runs WHERE trained_at < TIMESTAMP '2025-09-01')
