SELECT s.snapshot_id, min(s.property_id) AS property_id, min(s.extract_date) AS extract_date, min(s.source_file) AS source_file,
       min(CASE WHEN h.hotel_name IS NULL OR lower(trim(s.hotel_label)) <> lower(trim(h.hotel_name)) THEN s.hotel_label END) AS hotel_label,
       min(trim(h.hotel_name)) AS expected_name, count(*) AS n_rows
FROM booking_snapshots s LEFT JOIN hotels h USING (property_id)
GROUP BY s.snapshot_id
HAVING min(CASE WHEN h.hotel_name IS NULL OR lower(trim(s.hotel_label)) <> lower(trim(h.hotel_name)) THEN s.hotel_label END) IS NOT NULL
