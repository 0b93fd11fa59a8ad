SELECT * FROM rate_shop
QUALIFY row_number() OVER (PARTITION BY property_id, shop_date
  ORDER BY scraped_at DESC, own_rate NULLS LAST, compset_median NULLS LAST, price_rank NULLS LAST,
           bcom_rank NULLS LAST, holiday_note NULLS LAST) = 1
