WITH ${clicks},
gaps AS (SELECT *, coalesce(${next_visitor_click}, 3000000000) - epoch_seconds AS nextclick FROM clicks)
SELECT split, id, is_attributed, app, device, os, channel, hour, day,
       count(DISTINCT channel) OVER (PARTITION BY ip) AS x0,
       row_number() OVER (PARTITION BY ip, device, os ${in_time_order}) - 1 AS x1,
       count(DISTINCT hour) OVER (PARTITION BY ip, day) AS x2,
       count(DISTINCT app) OVER (PARTITION BY ip) AS x3,
       count(DISTINCT os) OVER (PARTITION BY ip, app) AS x4,
       count(DISTINCT device) OVER (PARTITION BY ip) AS x5,
       count(DISTINCT channel) OVER (PARTITION BY app) AS x6,
       row_number() OVER (PARTITION BY ip ${in_time_order}) - 1 AS x7,
       count(DISTINCT app) OVER (PARTITION BY ip, device, os) AS x8,
       nextclick,
       lag(nextclick) OVER (ORDER BY log_no, id) AS nextclick_shift,
       count(channel) OVER (PARTITION BY ip, day, hour) AS ip_tcount,
       count(channel) OVER (PARTITION BY ip, app) AS ip_app_count,
       count(channel) OVER (PARTITION BY ip, app, os) AS ip_app_os_count,
       var_samp(hour) OVER (PARTITION BY ip, day, channel) AS ip_tchan_count,
       var_samp(hour) OVER (PARTITION BY ip, app, os) AS ip_app_os_var,
       var_samp(day) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_var_day,
       avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_mean_hour
FROM gaps
