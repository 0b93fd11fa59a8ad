-- needs: current_predictions_full
WITH w AS (
  SELECT * FROM current_predictions_full WHERE stay_date BETWEEN DATE '2025-10-15' AND DATE '2025-10-15' + 90
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY stay_date) <= 60
), r AS (
  SELECT *, CASE WHEN is_local_event = 1 THEN 1 WHEN is_bank_holiday = 1 THEN 2 WHEN predicted_occ >= 0.85 THEN 3 WHEN data_quality = 'low' THEN 4 END AS p
  FROM w
)
SELECT property_id, rank::INT AS rank, stay_date,
  CASE p WHEN 1 THEN 'event' WHEN 2 THEN 'bank_holiday' WHEN 3 THEN 'high_demand' ELSE 'low_quality' END AS reason,
  predicted_occ, recommended_rate, coalesce(rate_tier, 'standard') AS rate_tier
FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY p, stay_date) AS rank FROM r WHERE p IS NOT NULL)
WHERE rank <= 8
