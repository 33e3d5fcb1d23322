WITH ${thinned_log}
SELECT row_id, row_number() OVER (ORDER BY is_attributed DESC, row_id) - 1 AS position,
       ip, app, device, os, channel, click_time, is_attributed
FROM thinned
