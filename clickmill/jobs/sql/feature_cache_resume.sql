WITH ${clicks}
SELECT split, id,
       count(DISTINCT channel) OVER (PARTITION BY ip) AS x0,
       row_number() OVER (PARTITION BY ip, device, os ${in_time_order}) - 1 AS x1,
       count(DISTINCT channel) OVER (PARTITION BY app) AS x6,
       coalesce(${next_visitor_click}, 3000000000) - epoch_seconds AS nextclick
FROM clicks
