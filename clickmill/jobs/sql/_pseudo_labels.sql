pseudo AS (
    SELECT click_id, ip, app, device, os, channel, click_time, if(score >= 0.5, 1, 0) AS is_attributed
    FROM test_log
    LEFT JOIN (
        SELECT DISTINCT click_id, is_attributed AS score FROM submissions WHERE path = 'output/stacked.csv'
    ) USING (click_id)
)
