WITH ${clicks}
SELECT split, id, is_attributed, ip, app, device, os, channel, day, hour, minute, second,
       ${hourly_counts},
       ${basic_counts}
FROM clicks
