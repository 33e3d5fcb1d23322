count(channel) OVER (PARTITION BY ip, day, in_test_hh) AS nip_day_test_hh,
count(channel) OVER (PARTITION BY ip, day, hour) AS nip_day_hh,
count(channel) OVER (PARTITION BY ip, day, hour, os) AS nip_hh_os,
count(channel) OVER (PARTITION BY ip, day, hour, app) AS nip_hh_app,
count(channel) OVER (PARTITION BY ip, day, hour, device) AS nip_hh_dev
