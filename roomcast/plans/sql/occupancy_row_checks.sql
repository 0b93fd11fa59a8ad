-- needs: clean_occupancy
WITH s AS (
  SELECT property_id,
    (SELECT count(*) FROM (SELECT stay_date FROM clean_occupancy c2 WHERE c2.property_id = c.property_id GROUP BY stay_date HAVING count(*) > 1)) AS duplicate_nights,
    (max(stay_date) - min(stay_date) + 1 - count(DISTINCT stay_date)) AS missing_nights,
    count(CASE WHEN occ_rate < 0 OR occ_rate > 1 THEN 1 END) AS occ_out_of_range,
    count(CASE WHEN rooms_let > tot_rooms THEN 1 END) AS let_over_rooms,
    count(CASE WHEN occ_rate IS NULL THEN 1 END) AS null_occ,
    count(CASE WHEN is_interpolated = 1 THEN 1 END) AS interpolated,
    count(*) AS nights
  FROM clean_occupancy c GROUP BY property_id
)
SELECT property_id, 'duplicate_nights' AS "check", duplicate_nights::BIGINT AS observed, duplicate_nights = 0 AS passed FROM s
UNION ALL SELECT property_id, 'missing_nights', missing_nights::BIGINT, missing_nights = 0 FROM s
UNION ALL SELECT property_id, 'occ_out_of_range', occ_out_of_range::BIGINT, occ_out_of_range = 0 FROM s
UNION ALL SELECT property_id, 'let_over_rooms', let_over_rooms::BIGINT, let_over_rooms = 0 FROM s
UNION ALL SELECT property_id, 'null_occ', null_occ::BIGINT, null_occ = 0 FROM s
UNION ALL SELECT property_id, 'interpolated', interpolated::BIGINT, interpolated < 0.2 * nights FROM s
