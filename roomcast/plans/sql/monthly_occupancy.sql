-- needs: clean_occupancy, room_type_lines
WITH b AS (
  SELECT property_id, year, month, avg(occ_rate) AS mean_occ, count(*) AS n_nights, sum(is_interpolated)::BIGINT AS n_interpolated
  FROM clean_occupancy GROUP BY ALL
), r AS (
  SELECT r.property_id, year(r.stay_date)::INT AS year, month(r.stay_date)::INT AS month,
    avg(CASE WHEN room_type = 'DB' THEN occ END) AS db_occ, avg(CASE WHEN room_type = 'DB_SB' THEN occ END) AS db_sb_occ,
    avg(CASE WHEN room_type = 'EXEC' THEN occ END) AS exec_occ, avg(CASE WHEN room_type = 'TB' THEN occ END) AS tb_occ
  FROM room_type_lines r SEMI JOIN clean_occupancy c ON c.property_id = r.property_id AND c.stay_date = r.stay_date
  GROUP BY ALL
)
SELECT b.*, r.db_occ, r.db_sb_occ, r.exec_occ, r.tb_occ FROM b LEFT JOIN r USING (property_id, year, month)
