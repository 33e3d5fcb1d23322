WITH ${clicks}
SELECT split, id, is_attributed, app, device, os, channel,
       count(channel) OVER (PARTITION BY ip) AS clicks_by_ip, wday AS dow, doy
FROM clicks
