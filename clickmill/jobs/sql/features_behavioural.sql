WITH ${clicks}
SELECT split, id, is_attributed, ip, app, device, os, channel, day, hour, minute, second,
       count(channel) OVER (PARTITION BY ip, day, in_test_hh) AS nip_day_test_hh,
       ${confidence_rates},
       ${behaviour},
       ${identical_history},
       ${app_history}
FROM (SELECT *, is_attributed AS known_label FROM clicks)
