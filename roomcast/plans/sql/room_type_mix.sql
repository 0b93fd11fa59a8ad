-- needs: room_type_lines
SELECT property_id, room_type, month, avg(occ) AS mean_occ, count(*) AS n_nights FROM (
  SELECT property_id, room_type, month(stay_date)::INT AS month, occ FROM room_type_lines WHERE occ IS NOT NULL)
GROUP BY GROUPING SETS ((property_id, room_type, month), (property_id, room_type))
