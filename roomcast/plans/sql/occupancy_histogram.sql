-- needs: clean_occupancy
WITH v AS (SELECT property_id, occ_rate FROM clean_occupancy WHERE occ_rate IS NOT NULL),
e AS (SELECT property_id, min(occ_rate) AS lo, max(occ_rate) AS hi FROM v GROUP BY property_id),
b AS (
  SELECT v.property_id, e.lo, e.hi, (e.hi - e.lo) / 30 AS w,
    CASE WHEN e.hi = e.lo THEN 1 ELSE least(floor((v.occ_rate - e.lo) / ((e.hi - e.lo) / 30))::INT + 1, 30) END AS bin
  FROM v JOIN e USING (property_id)
)
SELECT property_id, bin::INT AS bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*) AS n
FROM b GROUP BY property_id, bin, lo, w
