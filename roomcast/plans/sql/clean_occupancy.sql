WITH t AS (
  SELECT l.*, h.capacity::DOUBLE AS capacity
  FROM occupancy_lines l JOIN hotels h USING (property_id)
  WHERE lower(trim(l.room_type)) = 'totals' AND l.stay_date >= h.opened_on
  QUALIFY row_number() OVER (PARTITION BY l.property_id, l.stay_date ORDER BY l.report_file, l.line_id) = 1
), b AS (
  SELECT property_id, stay_date,
    CASE WHEN occ_pct IS NULL OR isnan(occ_pct) THEN NULL ELSE least(greatest(occ_pct / 100.0, 0.0), 1.0) END AS occ_raw,
    CASE WHEN rooms_let < 0 THEN 0.0 ELSE rooms_let END AS rooms_let,
    CASE WHEN avl < 0 THEN 0.0 ELSE avl END AS avl,
    least(coalesce(tot_rooms, capacity), capacity) AS tot_rooms,
    row_number() OVER (PARTITION BY property_id ORDER BY stay_date) AS rn
  FROM t
), n AS (
  SELECT *,
    last_value(CASE WHEN occ_raw IS NOT NULL THEN rn END IGNORE NULLS) OVER w_prev AS prev_rn,
    last_value(CASE WHEN occ_raw IS NOT NULL THEN stay_date END IGNORE NULLS) OVER w_prev AS prev_d,
    last_value(occ_raw IGNORE NULLS) OVER w_prev AS prev_v,
    first_value(CASE WHEN occ_raw IS NOT NULL THEN rn END IGNORE NULLS) OVER w_next AS next_rn,
    first_value(CASE WHEN occ_raw IS NOT NULL THEN stay_date END IGNORE NULLS) OVER w_next AS next_d,
    first_value(occ_raw IGNORE NULLS) OVER w_next AS next_v
  FROM b
  WINDOW w_prev AS (PARTITION BY property_id ORDER BY stay_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY property_id ORDER BY stay_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), f AS (
  SELECT *,
    CASE
      WHEN occ_raw IS NOT NULL THEN occ_raw
      WHEN prev_rn IS NOT NULL AND rn - prev_rn <= 30 AND next_rn IS NOT NULL AND next_rn - rn <= 30
        THEN prev_v + (next_v - prev_v) * (stay_date - prev_d) / (next_d - prev_d)
      WHEN prev_rn IS NOT NULL AND rn - prev_rn <= 30 THEN prev_v
      WHEN next_rn IS NOT NULL AND next_rn - rn <= 30 THEN next_v
    END AS filled
  FROM n
)
SELECT property_id, stay_date,
  round_even(filled * 1e6, 0) / 1e6 AS occ_rate,
  round_even(filled * 1e6, 0) / 1e6 * 100.0 AS occ_pct,
  rooms_let, avl, tot_rooms,
  year(stay_date)::INT AS year, month(stay_date)::INT AS month,
  (isodow(stay_date) - 1)::INT AS day_of_week, weekofyear(stay_date)::INT AS week_of_year,
  CASE WHEN isodow(stay_date) >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN month(stay_date) IN (4, 5, 6, 7, 9, 10, 11, 12) THEN 1 ELSE 0 END AS is_high_season,
  CASE WHEN occ_raw IS NULL THEN 1 ELSE 0 END AS is_interpolated
FROM f
