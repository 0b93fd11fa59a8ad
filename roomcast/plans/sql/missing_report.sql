WITH n AS (SELECT count(*) AS rows,
  count(*) - count(snapshot_id) AS snapshot_id, count(*) - count(property_id) AS property_id, count(*) - count(hotel_label) AS hotel_label,
  count(*) - count(extract_date) AS extract_date, count(*) - count(received_at) AS received_at, count(*) - count(source_file) AS source_file,
  count(*) - count(stay_date) AS stay_date, count(*) - count(weekday) AS weekday, count(*) - count(capacity) AS capacity,
  count(*) - count(ooo) AS ooo, count(*) - count(sold) AS sold, count(*) - count(revenue) AS revenue, count(*) - count(pickup_1d) AS pickup_1d
  FROM booking_snapshots),
l AS (UNPIVOT n ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE n_null)
SELECT column_name, n_null::BIGINT AS n_null, n_null / rows AS share, n_null / rows > 0.20 AS flagged FROM l WHERE n_null > 0
