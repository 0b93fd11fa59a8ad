-- needs: clean_rate_shop
SELECT property_id, year(shop_date)::INT AS year, month(shop_date)::INT AS month, avg(own_rate) AS own_rate,
  avg(compset_median) AS compset_median, avg(price_vs_compset) AS price_vs_compset,
  sum(is_bank_holiday)::BIGINT AS n_bank_holidays, count(*) AS n_nights
FROM clean_rate_shop GROUP BY ALL
