-- needs: clean_rate_shop
SELECT property_id, count(*) AS n_nights, avg(CASE WHEN own_rate > compset_median THEN 1.0 ELSE 0.0 END) AS share_above,
  avg(own_rate - compset_median) AS mean_diff, median(price_rank)::DOUBLE AS median_rank,
  count(CASE WHEN price_rank = 1 THEN 1 END) AS n_rank_1
FROM clean_rate_shop WHERE own_rate IS NOT NULL AND compset_median IS NOT NULL GROUP BY property_id
