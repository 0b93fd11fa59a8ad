WITH f AS (
  SELECT p.*, h.capacity::DOUBLE AS cap, coalesce(p.days_ahead, 180) AS d, coalesce(p.floor_price, 79.0) AS fl
  FROM published_forecasts p LEFT JOIN hotels h USING (property_id)
), a AS (
  SELECT *,
    CASE WHEN d > 90 AND pace_gap IS NOT NULL THEN coalesce(
      CASE WHEN pace_gap < -15 THEN -0.08 * least(abs(pace_gap) / cap, 1.0) WHEN pace_gap > 5 THEN 0.04 * least(abs(pace_gap) / cap, 1.0) ELSE 0.0 END, 0.0)
      ELSE 0.0 END AS pace,
    (CASE WHEN bob_occ IS NULL THEN 0.0
          WHEN d <= 30 AND abs(bob_occ - stage1_occ) > 0.15 THEN 0.35 * (bob_occ - stage1_occ)
          WHEN d > 30 AND d <= 90 AND abs(bob_occ - stage1_occ) > 0.25 THEN 0.15 * (bob_occ - stage1_occ) ELSE 0.0 END)
    + (CASE WHEN d <= 60 AND pickup_velocity > 0.15 THEN 0.03 WHEN d <= 60 AND pickup_velocity < -0.05 THEN -0.03 ELSE 0.0 END) AS bob
  FROM f
), o AS (
  SELECT *, least(greatest(stage1_occ + pace + bob, 0.0), 1.0) AS occ,
    least(greatest(least(greatest(stage1_occ - 0.12, 0.0), 1.0) + pace + bob, 0.0), 1.0) AS lo,
    least(greatest(least(greatest(stage1_occ + 0.12, 0.0), 1.0) + pace + bob, 0.0), 1.0) AS hi
  FROM a
)
SELECT forecast_id, property_id, stay_date,
  round_even(pace * 1e4, 0) / 1e4 AS pace_adj, round_even(bob * 1e4, 0) / 1e4 AS bob_adj,
  round_even(occ * 1e4, 0) / 1e4 AS predicted_occ, round_even(occ * cap, 0)::INT AS predicted_rooms,
  round_even(lo * 1e4, 0) / 1e4 AS occ_low, round_even(hi * 1e4, 0) / 1e4 AS occ_high,
  CASE WHEN occ >= 0.90 THEN 'premium' WHEN occ >= 0.75 THEN 'high' WHEN occ >= 0.60 THEN 'standard' WHEN occ >= 0.45 THEN 'value' ELSE 'promotional' END AS rate_tier,
  round_even(fl * CASE WHEN occ >= 0.90 THEN 1.35 WHEN occ >= 0.75 THEN 1.20 WHEN occ >= 0.60 THEN 1.05 WHEN occ >= 0.45 THEN 0.95 ELSE 0.85 END * 100, 0) / 100 AS recommended_rate,
  CASE WHEN d <= 30 THEN 'high' WHEN d <= 90 THEN 'medium' ELSE 'low' END AS data_quality
FROM o
