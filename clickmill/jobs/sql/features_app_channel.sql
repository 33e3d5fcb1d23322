WITH ${clicks}
SELECT split, id, is_attributed, ip, app, device, os, channel, hour, ${basic_counts},
       count(*) OVER (PARTITION BY app, channel) AS app_channel_count
FROM clicks
