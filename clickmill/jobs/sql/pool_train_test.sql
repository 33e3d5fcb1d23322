WITH ${clicks}
SELECT split, id, row_number() OVER (ORDER BY log_no, id) - 1 AS position,
       ip, app, device, os, channel, click_time, is_attributed, coalesce(is_attributed, 99) AS label_filled
FROM clicks
