WITH ${clicks}, ${thinned_log}
SELECT split, id, is_attributed, app, channel, device, os, hour, day,
       count(channel) OVER (PARTITION BY ip, day, in_test_hh) AS nip_day_test_hh,
       ${behaviour},
       count(channel) OVER (PARTITION BY ip, day, hour, os) AS nip_hh_os,
       count(channel) OVER (PARTITION BY ip, day, hour, device) AS nip_hh_dev
FROM clicks
WHERE split = 'test' OR id IN (SELECT row_id FROM thinned)
