WITH ${clicks}
SELECT split, id, is_attributed, ip, app, device, os, channel, day, hour,
       count(channel) OVER (PARTITION BY ip, app) AS ip_app_count,
       count(channel) OVER (PARTITION BY ip, day, hour, os) AS nip_hh_os,
       count(channel) OVER (PARTITION BY ip, day, hour, device) AS nip_hh_dev
FROM clicks
