WITH ${numbered_log}
SELECT row_id, position, ip, app, device, os, channel, click_time, is_attributed
FROM (SELECT *, greatest(110 * n_rows // 185 - 1, 0) AS first_position FROM numbered)
WHERE position >= first_position AND position < first_position + 40 * n_rows // 185
