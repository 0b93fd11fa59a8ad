-- needs: clean_occupancy, seasonal_baseline
SELECT property_id, stage2_regime, lead_band, count(*) AS n_rows, avg(abs(occ_rate - predicted_occ)) AS mae,
       avg(occ_rate - predicted_occ) AS bias, avg(abs(occ_rate - baseline)) AS baseline_mae,
       1 - mae / nullif(baseline_mae, 0) AS skill, avg(CASE WHEN occ_rate BETWEEN occ_low AND occ_high THEN 1.0 ELSE 0.0 END) AS coverage
FROM (SELECT f.*, r.stage2_regime, o.occ_rate, coalesce(b.mean_occ, d.mean_occ) AS baseline,
             CASE WHEN days_ahead <= 7 THEN '0-7' WHEN days_ahead <= 14 THEN '8-14' WHEN days_ahead <= 30 THEN '15-30'
                  WHEN days_ahead <= 60 THEN '31-60' WHEN days_ahead <= 90 THEN '61-90' ELSE '91+' END AS lead_band
      FROM published_forecasts f JOIN model_runs r USING (run_id) JOIN clean_occupancy o USING (property_id, stay_date)
      LEFT JOIN seasonal_baseline b ON b.property_id = f.property_id AND b.month = month(f.stay_date) AND b.day_of_week = isodow(f.stay_date) - 1
      LEFT JOIN seasonal_baseline d ON d.property_id = f.property_id AND d.month IS NULL AND d.day_of_week = isodow(f.stay_date) - 1
      WHERE o.occ_rate IS NOT NULL AND f.days_ahead >= 0)
WHERE baseline IS NOT NULL GROUP BY ALL
