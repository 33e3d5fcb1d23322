var_samp(day) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_var_day,
var_samp(hour) OVER (PARTITION BY ip, app, os) AS ip_app_os_var_hour,
var_samp(hour) OVER (PARTITION BY ip, day, channel) AS ip_day_channel_var_hour,
count(channel) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_count_channel,
count(channel) OVER (PARTITION BY ip, app) AS ip_app_count_channel,
count(channel) OVER (PARTITION BY ip, app, os) AS ip_app_os_count_channel,
count(channel) OVER (PARTITION BY ip, app, day, hour) AS ip_app_day_hour_count_channel,
avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_mean_hour,
count(*) OVER (PARTITION BY app) / count(DISTINCT ip) OVER (PARTITION BY app) AS app_avgviewperdistinct_ip,
count(channel) OVER (PARTITION BY app) AS app_count_channel,
count(app) OVER (PARTITION BY channel) AS channel_count_app,
lead(epoch_seconds) OVER (PARTITION BY ip ${in_time_order}) - epoch_seconds AS ip_nextclick,
lead(epoch_seconds) OVER (PARTITION BY ip, app ${in_time_order}) - epoch_seconds AS ip_app_nextclick,
lead(epoch_seconds) OVER (PARTITION BY ip, channel ${in_time_order}) - epoch_seconds AS ip_channel_nextclick,
lead(epoch_seconds) OVER (PARTITION BY ip, os ${in_time_order}) - epoch_seconds AS ip_os_nextclick
