-- needs: clean_pickup, clean_occupancy
SELECT property_id, o.is_weekend, p.days_ahead, count(*) AS n_nights, avg(p.bob_sold / o.rooms_let) AS mean_share,
       quantile_cont(p.bob_sold / o.rooms_let, 0.25) AS p25_share, quantile_cont(p.bob_sold / o.rooms_let, 0.5) AS median_share,
       quantile_cont(p.bob_sold / o.rooms_let, 0.75) AS p75_share, sum(p.bob_sold) / sum(o.rooms_let) AS pooled_share
FROM clean_pickup p JOIN clean_occupancy o USING (property_id, stay_date)
WHERE p.bob_sold IS NOT NULL AND o.rooms_let > 0 AND p.snapshot_id IN (
    SELECT arg_max(s.snapshot_id, (s.received_at, s.snapshot_id)) FROM booking_snapshots s JOIN hotels h USING (property_id)
    WHERE lower(trim(s.hotel_label)) = lower(trim(h.hotel_name)) GROUP BY s.property_id, s.extract_date)
GROUP BY property_id, o.is_weekend, p.days_ahead
