WITH daily_input AS (
  SELECT p.forecast_id, p.property_id, p.stay_date, p.stage1_occ, p.bob_occ, p.pace_gap, p.pickup_velocity, p.is_bank_holiday,
    p.is_local_event, h.capacity::DOUBLE AS cap, coalesce(p.days_ahead, 90) AS d, coalesce(p.floor_price, 79.0) AS fl, 'high' AS q
  FROM published_forecasts p LEFT JOIN hotels h USING (property_id)
), a AS (
  SELECT *,
    CASE WHEN d > 90 AND pace_gap IS NOT NULL THEN coalesce(
      CASE WHEN pace_gap < -15 THEN -0.08 * least(abs(pace_gap) / cap, 1.0) WHEN pace_gap > 5 THEN 0.04 * least(abs(pace_gap) / cap, 1.0) ELSE 0.0 END, 0.0)
      ELSE 0.0 END AS pace,
    (CASE WHEN bob_occ IS NULL THEN 0.0
          WHEN d <= 30 AND abs(bob_occ - stage1_occ) > 0.15 THEN 0.35 * (bob_occ - stage1_occ)
          WHEN d > 30 AND d <= 90 AND abs(bob_occ - stage1_occ) > 0.25 THEN 0.15 * (bob_occ - stage1_occ) ELSE 0.0 END)
    + (CASE WHEN d <= 60 AND pickup_velocity > 3 THEN 0.03 WHEN d <= 60 AND pickup_velocity < -2 THEN -0.03 ELSE 0.0 END) AS bob
  FROM daily_input
), o AS (
  SELECT *, round_even(least(greatest(stage1_occ + pace + bob, 0.0), 1.0) * 1e4, 0) / 1e4 AS occ FROM a
), r AS (
  SELECT *,
    CASE WHEN occ >= 0.92 THEN 'premium' WHEN occ >= 0.82 THEN 'high' WHEN occ >= 0.68 THEN 'standard' WHEN occ >= 0.50 THEN 'value' ELSE 'promotional' END AS tier,
    fl * CASE WHEN occ >= 0.92 THEN 2.20 WHEN occ >= 0.82 THEN 1.80 WHEN occ >= 0.68 THEN 1.40 WHEN occ >= 0.50 THEN 1.10 ELSE 0.90 END
       * CASE WHEN is_bank_holiday = 1 OR is_local_event = 1 THEN 1.10 ELSE 1.0 END
       * CASE WHEN d <= 7 AND occ >= 0.75 THEN 1.08 ELSE 1.0 END AS rate0
  FROM o
), priced AS (
SELECT *, round_even(pace * 1e4, 0) / 1e4 AS pace_adj, round_even(bob * 1e4, 0) / 1e4 AS bob_adj,
  occ AS predicted_occ, round_even(occ * cap, 0)::INT AS predicted_rooms,
  round_even(least(greatest(occ - 0.12, 0.0), 1.0) * 1e4, 0) / 1e4 AS occ_low,
  round_even(least(greatest(occ + 0.12, 0.0), 1.0) * 1e4, 0) / 1e4 AS occ_high,
  tier AS rate_tier, round_even(greatest(rate0, fl) * 100, 0) / 100 AS recommended_rate,
  CASE WHEN q = 'high' AND d <= 60 THEN 'high' WHEN q IN ('high', 'medium') AND d <= 90 THEN 'medium' ELSE 'low' END AS data_quality
FROM r
)
SELECT forecast_id, property_id, stay_date, pace_adj, bob_adj, predicted_occ, predicted_rooms, occ_low, occ_high, rate_tier, recommended_rate, data_quality
FROM priced
