WITH ${clicks}
SELECT split, id,
       row_number() OVER (PARTITION BY ip ${in_time_order}) - 1 AS prev_ip_clicks,
       count(*) OVER (PARTITION BY ip) - prev_ip_clicks - 1 AS future_ip_clicks,
       ${app_history},
       ${identical_history}
FROM clicks
