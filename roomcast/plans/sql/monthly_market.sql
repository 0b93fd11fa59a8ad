-- needs: clean_budget
SELECT property_id, month(target_date)::INT AS month, avg(h_occ) AS h_occ, avg(cs_occ) AS cs_occ, avg(h_adr) AS h_adr,
  avg(cs_adr) AS cs_adr, avg(b_occ) AS b_occ, avg(b_adr) AS b_adr, avg(price_vs_compset) AS price_vs_compset
FROM clean_budget GROUP BY ALL
