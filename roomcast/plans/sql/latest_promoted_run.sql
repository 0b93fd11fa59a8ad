WITH a AS (SELECT * FROM model_runs WHERE promoted ORDER BY trained_at DESC, run_id DESC LIMIT 1),
m AS (SELECT * FROM model_runs WHERE promoted AND mae_operational IS NOT NULL ORDER BY trained_at DESC, run_id DESC LIMIT 1)
SELECT a.run_id, a.trained_at, a.stage2_regime, m.run_id AS metrics_run_id, m.mae_operational, m.mae_all_folds, m.r2_mean, m.occ_accuracy_pct
FROM (SELECT 1 AS k) one LEFT JOIN a ON true LEFT JOIN m ON true
