SELECT click_id, ip, app, device, os, channel, click_time, printf('%.3f', score)::DOUBLE AS is_attributed
FROM test_log
LEFT JOIN (
    SELECT DISTINCT click_id, is_attributed AS score FROM submissions WHERE path = 'output/trees_b.csv'
) USING (click_id)
