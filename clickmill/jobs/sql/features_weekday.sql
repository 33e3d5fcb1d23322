WITH ${clicks}
SELECT split, id, is_attributed, app, device, os, channel, hour, wday, in_test_hh,
       coalesce(${next_visitor_click}, 3000000000) - epoch_seconds AS next_click,
       count(*) OVER (PARTITION BY ip) AS ip_count,
       count(*) OVER (PARTITION BY os, device) AS os_device_count,
       count(*) OVER (PARTITION BY os, app, channel) AS os_app_channel_count,
       count(*) OVER (PARTITION BY ip, device) AS ip_device_count,
       count(*) OVER (PARTITION BY app, channel) AS app_channel_count,
       count(*) OVER (PARTITION BY ip, wday, in_test_hh) AS ip_wday_in_test_hh_count,
       count(*) OVER (PARTITION BY ip, wday, hour) AS ip_wday_hour_count,
       count(*) OVER (PARTITION BY ip, os, wday, hour) AS ip_os_wday_hour_count,
       count(*) OVER (PARTITION BY ip, app, wday, hour) AS ip_app_wday_hour_count,
       count(*) OVER (PARTITION BY ip, device, wday, hour) AS ip_device_wday_hour_count,
       count(*) OVER (PARTITION BY ip, app, os) AS ip_app_os_count,
       count(*) OVER (PARTITION BY wday, hour, app) AS wday_hour_app_count
FROM clicks
