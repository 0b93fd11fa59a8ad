SELECT property_id, stay_date, upper(trim(room_type)) AS room_type,
  CASE WHEN occ_pct IS NULL OR isnan(occ_pct) THEN NULL ELSE least(greatest(occ_pct / 100.0, 0.0), 1.0) END AS occ
FROM occupancy_lines
WHERE upper(trim(room_type)) IN ('DB', 'DB_SB', 'EXEC', 'TB')
QUALIFY row_number() OVER (PARTITION BY property_id, stay_date, upper(trim(room_type)) ORDER BY report_file, line_id) = 1
