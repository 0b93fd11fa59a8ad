WITH c AS (
  SELECT s.property_id, s.snapshot_id, s.extract_date, s.received_at
  FROM booking_snapshots s JOIN hotels h USING (property_id)
  WHERE lower(trim(s.hotel_label)) = lower(trim(h.hotel_name))
    AND s.extract_date <= DATE '2025-12-31' AND s.received_at < TIMESTAMP '2026-01-01 00:00:00'
)
SELECT property_id, arg_max(snapshot_id, (extract_date, received_at, snapshot_id)) AS snapshot_id FROM c GROUP BY property_id
