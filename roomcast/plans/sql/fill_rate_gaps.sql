-- needs: clean_rate_shop
WITH b AS (
  SELECT property_id, shop_date, own_rate, compset_median, price_rank,
    row_number() OVER (PARTITION BY property_id ORDER BY shop_date) AS rn
  FROM clean_rate_shop
), n AS (
  SELECT *,
    last_value(CASE WHEN own_rate IS NOT NULL THEN rn END IGNORE NULLS) OVER wp AS o_prn,
    last_value(own_rate IGNORE NULLS) OVER wp AS o_pv,
    first_value(CASE WHEN own_rate IS NOT NULL THEN rn END IGNORE NULLS) OVER wn AS o_nrn,
    first_value(own_rate IGNORE NULLS) OVER wn AS o_nv,
    last_value(CASE WHEN compset_median IS NOT NULL THEN rn END IGNORE NULLS) OVER wp AS c_prn,
    last_value(compset_median IGNORE NULLS) OVER wp AS c_pv,
    first_value(CASE WHEN compset_median IS NOT NULL THEN rn END IGNORE NULLS) OVER wn AS c_nrn,
    first_value(compset_median IGNORE NULLS) OVER wn AS c_nv,
    coalesce(last_value(price_rank IGNORE NULLS) OVER wp, first_value(price_rank IGNORE NULLS) OVER wn) AS rank_filled
  FROM b
  WINDOW wp AS (PARTITION BY property_id ORDER BY shop_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY property_id ORDER BY shop_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT property_id, shop_date,
  CASE WHEN own_rate IS NOT NULL THEN own_rate
       WHEN o_prn IS NULL OR rn - o_prn > 7 THEN NULL
       WHEN o_nrn IS NOT NULL THEN o_pv + (o_nv - o_pv) * (rn - o_prn) / (o_nrn - o_prn)
       ELSE o_pv END AS own_rate,
  CASE WHEN compset_median IS NOT NULL THEN compset_median
       WHEN c_prn IS NULL OR rn - c_prn > 7 THEN NULL
       WHEN c_nrn IS NOT NULL THEN c_pv + (c_nv - c_pv) * (rn - c_prn) / (c_nrn - c_prn)
       ELSE c_pv END AS compset_median,
  rank_filled AS price_rank
FROM n
