WITH c AS (
  SELECT s.property_id, s.snapshot_id, s.extract_date, s.received_at
  FROM booking_snapshots s JOIN hotels h USING (property_id)
  WHERE lower(trim(s.hotel_label)) = lower(trim(h.hotel_name))
    AND s.extract_date <= DATE '2025-06-30' AND s.received_at < TIMESTAMP '2025-07-01 00:00:00'
), b AS (
  SELECT property_id, arg_max(snapshot_id, (extract_date, received_at, snapshot_id)) AS snapshot_id,
         max(extract_date) AS extract_date
  FROM c GROUP BY property_id
)
SELECT h.property_id, b.snapshot_id, b.extract_date,
  coalesce((DATE '2025-06-30' - b.extract_date)::INT, 999) AS staleness_days,
  CASE WHEN DATE '2025-06-30' - b.extract_date = 0 THEN 'high' WHEN DATE '2025-06-30' - b.extract_date <= 2 THEN 'medium' ELSE 'low' END AS quality
FROM hotels h LEFT JOIN b USING (property_id)
