count(channel) OVER (PARTITION BY ip, day, hour) AS n_channels,
count(channel) OVER (PARTITION BY ip, app) AS ip_app_count,
count(channel) OVER (PARTITION BY ip, app, os) AS ip_app_os_count
