-- needs: rate_shop_latest
WITH e AS (
  SELECT property_id, shop_date, generate_subscripts(competitor_prices, 1) AS competitor, unnest(competitor_prices) AS raw
  FROM rate_shop_latest
)
SELECT property_id, shop_date, competitor::INT AS competitor,
  CASE WHEN regexp_matches(trim(regexp_replace(raw, '[£,]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
       THEN trim(regexp_replace(raw, '[£,]', '', 'g'))::DOUBLE END AS price,
  coalesce(lower(trim(raw)) = 'sold out', false) AS is_sold_out
FROM e
