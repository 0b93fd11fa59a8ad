WITH pairs AS (SELECT DISTINCT property_id, run_id FROM published_forecasts),
cur AS (
  SELECT p.property_id, arg_max(r.run_id, (r.trained_at, r.run_id)) AS run_id
  FROM pairs p JOIN model_runs r ON r.run_id = p.run_id AND r.promoted GROUP BY p.property_id
)
SELECT * FROM (
  SELECT f.* FROM published_forecasts f JOIN cur USING (property_id, run_id)
  QUALIFY row_number() OVER (PARTITION BY f.property_id, f.stay_date ORDER BY f.forecast_id) = 1)
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY stay_date) <= 365
