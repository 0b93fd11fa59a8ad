-- needs: clean_occupancy, clean_rate_shop, expand_calendar
WITH f AS (
  SELECT property_id, night, max(CASE WHEN kind = 'bank_holiday' THEN 1 ELSE 0 END) AS is_bank_holiday,
         max(CASE WHEN kind = 'local_event' THEN 1 ELSE 0 END) AS is_local_event
  FROM expand_calendar WHERE kind IN ('bank_holiday', 'local_event') GROUP BY ALL
), r AS (
  SELECT o.property_id, o.occ_rate AS y, s.own_rate, s.compset_median, s.price_vs_compset, s.bcom_rank_norm,
    o.is_weekend::DOUBLE AS is_weekend, o.is_high_season::DOUBLE AS is_high_season, o.month::DOUBLE AS month,
    coalesce(f.is_bank_holiday, 0)::DOUBLE AS is_bank_holiday, coalesce(f.is_local_event, 0)::DOUBLE AS is_local_event
  FROM clean_occupancy o
  LEFT JOIN clean_rate_shop s ON s.property_id = o.property_id AND s.shop_date = o.stay_date
  LEFT JOIN f ON f.property_id = o.property_id AND f.night = o.stay_date
), l AS (
  UNPIVOT r ON own_rate, compset_median, price_vs_compset, bcom_rank_norm, is_weekend, is_high_season, month, is_bank_holiday, is_local_event
  INTO NAME feature VALUE x
)
SELECT property_id, feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(y, x) END AS r
FROM l WHERE y IS NOT NULL GROUP BY property_id, feature
