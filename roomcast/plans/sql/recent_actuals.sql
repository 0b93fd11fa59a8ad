-- needs: clean_occupancy
SELECT property_id, position::INT AS position, stay_date, occ_rate, rooms_let, tot_rooms, is_interpolated
FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY stay_date DESC) AS position
      FROM clean_occupancy WHERE stay_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
WHERE position <= 500
