WITH t AS (
  SELECT *, row_number() OVER (ORDER BY trained_at DESC, run_id DESC)::INT AS position FROM model_runs
  QUALIFY position <= 10
), b AS (SELECT arg_max(run_id, (occ_accuracy_pct, trained_at, run_id)) AS best FROM t WHERE occ_accuracy_pct IS NOT NULL)
SELECT position, run_id, trained_at, stage2_regime, promoted, mae_operational, occ_accuracy_pct, coalesce(run_id = (SELECT best FROM b), false) AS is_best
FROM t
