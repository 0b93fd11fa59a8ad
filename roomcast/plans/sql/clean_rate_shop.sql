-- needs: rate_shop_latest
WITH p AS (
  SELECT *,
    list_transform(competitor_prices, lambda x: CASE WHEN regexp_matches(trim(regexp_replace(x, '[£,]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
                                          THEN trim(regexp_replace(x, '[£,]', '', 'g'))::DOUBLE END) AS prices
  FROM rate_shop_latest
), q AS (
  SELECT property_id, shop_date,
    CASE WHEN regexp_matches(trim(regexp_replace(own_rate, '[£,]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
         THEN trim(regexp_replace(own_rate, '[£,]', '', 'g'))::DOUBLE END AS own_rate,
    coalesce(
      CASE WHEN regexp_matches(trim(regexp_replace(compset_median, '[£,]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
           THEN trim(regexp_replace(compset_median, '[£,]', '', 'g'))::DOUBLE END,
      list_aggregate(list_filter(prices, lambda x: x IS NOT NULL), 'median')) AS compset_median,
    len(list_filter(prices, lambda x: x IS NOT NULL))::INT AS n_competitors,
    CASE WHEN regexp_matches(price_rank, '^\s*([0-9]+)\s+of\s+([0-9]+)\s*$') THEN regexp_extract(price_rank, '^\s*([0-9]+)\s+of\s+([0-9]+)\s*$', 1)::INT END AS price_rank,
    CASE WHEN regexp_matches(price_rank, '^\s*([0-9]+)\s+of\s+([0-9]+)\s*$') THEN regexp_extract(price_rank, '^\s*([0-9]+)\s+of\s+([0-9]+)\s*$', 2)::INT END AS price_rank_total,
    CASE WHEN regexp_matches(bcom_rank, '^\s*([0-9]+)\s+of\s+([0-9]+)\s*$') THEN regexp_extract(bcom_rank, '^\s*([0-9]+)\s+of\s+([0-9]+)\s*$', 1)::INT END AS bcom_rank,
    CASE WHEN regexp_matches(bcom_rank, '^\s*([0-9]+)\s+of\s+([0-9]+)\s*$') THEN regexp_extract(bcom_rank, '^\s*([0-9]+)\s+of\s+([0-9]+)\s*$', 2)::INT END AS bcom_rank_total,
    CASE WHEN lower(holiday_note) LIKE '%bank%' THEN 1 ELSE 0 END AS is_bank_holiday,
    CASE WHEN lower(holiday_note) LIKE '%cultural%' THEN 1 ELSE 0 END AS is_cultural_holiday
  FROM p
)
SELECT *,
  round_even(CASE WHEN compset_median <> 0 THEN own_rate / compset_median END * 1000, 0) / 1000 AS price_vs_compset,
  round_even(CASE WHEN bcom_rank_total <> 0 THEN bcom_rank::DOUBLE / bcom_rank_total END * 1000, 0) / 1000 AS bcom_rank_norm
FROM q
