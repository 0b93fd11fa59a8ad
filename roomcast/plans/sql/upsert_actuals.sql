-- needs: clean_occupancy, clean_occupancy_without_rev2
WITH s AS (
  SELECT property_id, stay_date, occ_rate, trunc(rooms_let)::INT AS rooms_let, trunc(tot_rooms)::INT AS tot_rooms, trunc(avl)::INT AS avl,
    round_even(occ_rate * 100 * 10, 0) / 10 AS occ_pct, is_interpolated = 1 AS is_interpolated
  FROM clean_occupancy_without_rev2
), b AS (
  SELECT property_id, stay_date, occ_rate, trunc(rooms_let)::INT AS rooms_let, trunc(tot_rooms)::INT AS tot_rooms, trunc(avl)::INT AS avl,
    round_even(occ_pct * 10, 0) / 10 AS occ_pct, is_interpolated = 1 AS is_interpolated
  FROM clean_occupancy WHERE stay_date BETWEEN DATE '2024-12-01' AND DATE '2025-01-31'
)
SELECT s.* FROM s ANTI JOIN b USING (property_id, stay_date)
UNION ALL
SELECT b.property_id, b.stay_date, b.occ_rate, b.rooms_let, b.tot_rooms, CASE WHEN s.property_id IS NOT NULL THEN s.avl ELSE b.avl END AS avl, b.occ_pct,
  CASE WHEN s.property_id IS NOT NULL THEN s.is_interpolated ELSE b.is_interpolated END
FROM b LEFT JOIN s USING (property_id, stay_date)
