WITH r AS (
  SELECT * , month(target_date) AS m FROM budget_days WHERE target_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id, target_date
    ORDER BY cs_occ NULLS LAST, cs_adr NULLS LAST, h_occ NULLS LAST, h_adr NULLS LAST, h_rns NULLS LAST,
             h_rev NULLS LAST, b_occ NULLS LAST, b_adr NULLS LAST, b_rns NULLS LAST, b_rev NULLS LAST) = 1
), s1 AS (
  SELECT * REPLACE (
    coalesce(cs_occ, median(cs_occ) OVER (PARTITION BY property_id, m)) AS cs_occ,
    coalesce(cs_adr, median(cs_adr) OVER (PARTITION BY property_id, m)) AS cs_adr,
    coalesce(h_adr, median(h_adr) OVER (PARTITION BY property_id, m)) AS h_adr,
    coalesce(h_rns, median(h_rns) OVER (PARTITION BY property_id, m)) AS h_rns,
    coalesce(h_rev, median(h_rev) OVER (PARTITION BY property_id, m)) AS h_rev)
  FROM r
), s2 AS (
  SELECT * REPLACE (
    coalesce(cs_occ, median(cs_occ) OVER (PARTITION BY property_id)) AS cs_occ,
    coalesce(cs_adr, median(cs_adr) OVER (PARTITION BY property_id)) AS cs_adr,
    coalesce(h_adr, median(h_adr) OVER (PARTITION BY property_id)) AS h_adr,
    coalesce(h_rns, median(h_rns) OVER (PARTITION BY property_id)) AS h_rns,
    coalesce(h_rev, median(h_rev) OVER (PARTITION BY property_id)) AS h_rev)
  FROM s1
), s3 AS (
  SELECT * REPLACE (
    CASE WHEN h_adr < 20 THEN median(CASE WHEN m = 1 THEN h_adr END) OVER (PARTITION BY property_id) ELSE h_adr END AS h_adr)
  FROM s2
), s4 AS (
  SELECT * REPLACE (
    CASE WHEN m = 12 AND b_occ = 0 THEN round_even(avg(CASE WHEN m <> 12 THEN b_occ END) OVER (PARTITION BY property_id) * 100, 0) / 100 ELSE b_occ END AS b_occ,
    CASE WHEN m = 12 AND b_adr = 0 THEN round_even(avg(CASE WHEN m <> 12 THEN b_adr END) OVER (PARTITION BY property_id) * 100, 0) / 100 ELSE b_adr END AS b_adr,
    CASE WHEN m = 12 AND b_rns = 0 THEN round_even(avg(CASE WHEN m <> 12 THEN b_rns END) OVER (PARTITION BY property_id) * 100, 0) / 100 ELSE b_rns END AS b_rns,
    CASE WHEN m = 12 AND b_rev = 0 THEN round_even(avg(CASE WHEN m <> 12 THEN b_rev END) OVER (PARTITION BY property_id) * 100, 0) / 100 ELSE b_rev END AS b_rev)
  FROM s3
), s5 AS (
  SELECT * REPLACE (
    CASE WHEN h_occ > 1 THEN 1.0 ELSE h_occ END AS h_occ,
    CASE WHEN cs_occ > 1 THEN 1.0 ELSE cs_occ END AS cs_occ,
    CASE WHEN b_occ > 1 THEN 1.0 ELSE b_occ END AS b_occ)
  FROM s4
)
SELECT property_id, target_date, ly_date, cs_occ, cs_adr, h_occ, h_adr, h_rns, h_rev, b_occ, b_adr, b_rns, b_rev,
  round_even(h_occ * h_adr * 100, 0) / 100 AS h_revpar,
  round_even(cs_occ * cs_adr * 100, 0) / 100 AS cs_revpar,
  round_even(CASE WHEN cs_adr <> 0 THEN h_adr / cs_adr END * 1000, 0) / 1000 AS price_vs_compset,
  round_even((b_occ - h_occ) * 10000, 0) / 10000 AS budget_occ_gap,
  round_even((b_adr - h_adr) * 100, 0) / 100 AS budget_adr_gap
FROM s5
