WITH ${clicks}
SELECT split, id, is_attributed, ip, app, device, os, channel, hour, ${basic_counts}
FROM clicks
