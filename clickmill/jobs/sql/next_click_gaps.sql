WITH ${clicks}
SELECT split, id,
       lead(epoch_seconds) OVER (PARTITION BY ip ${in_time_order}) - epoch_seconds AS ip_gap,
       ${next_visitor_click} - epoch_seconds AS visitor_gap,
       coalesce(visitor_gap, 3000000000 - epoch_seconds) AS visitor_gap_filled,
       visitor_gap % 86400 AS visitor_gap_wrapped
FROM clicks
