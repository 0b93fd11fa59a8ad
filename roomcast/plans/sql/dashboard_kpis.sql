-- needs: current_predictions_full
WITH s AS (
  SELECT property_id, (stay_date - DATE '2025-10-15') AS d, predicted_occ, pace_gap, data_quality FROM current_predictions_full
), a AS (
  SELECT property_id,
    avg(CASE WHEN d BETWEEN 0 AND 30 THEN predicted_occ END) AS o30, avg(CASE WHEN d BETWEEN 0 AND 60 THEN predicted_occ END) AS o60,
    avg(CASE WHEN d BETWEEN 0 AND 90 THEN predicted_occ END) AS o90,
    avg(CASE WHEN d BETWEEN 0 AND 60 THEN pace_gap END) AS avg_pace_gap,
    count(CASE WHEN d BETWEEN 0 AND 60 AND pace_gap > 0 THEN 1 END) AS ahead, count(CASE WHEN d BETWEEN 0 AND 60 AND pace_gap < 0 THEN 1 END) AS behind,
    count(CASE WHEN d BETWEEN 0 AND 30 THEN 1 END) AS n30, count(CASE WHEN d BETWEEN 0 AND 30 AND data_quality = 'high' THEN 1 END) AS h30,
    count(CASE WHEN d BETWEEN 0 AND 30 AND data_quality IN ('high', 'medium') THEN 1 END) AS m30
  FROM s GROUP BY property_id
)
SELECT h.property_id, coalesce(o30, 0.0) AS occ_30, coalesce(o60, 0.0) AS occ_60, coalesce(o90, 0.0) AS occ_90,
  avg_pace_gap::DOUBLE AS avg_pace_gap, coalesce(ahead, 0) AS nights_ahead, coalesce(behind, 0) AS nights_behind,
  CASE WHEN h30 > n30 / 2.0 THEN 'high' WHEN m30 > 0 THEN 'medium' ELSE 'low' END AS quality,
  a.property_id IS NOT NULL AS has_run
FROM hotels h LEFT JOIN a USING (property_id)
