clicks AS (
    SELECT *, ${clock}
    FROM (
        SELECT 'train' AS split, 0 AS log_no, row_id AS id, is_attributed,
               ip, app, device, os, channel, click_time, chunk_no
        FROM train_log
        UNION ALL
        SELECT 'test', 1, click_id, NULL, ip, app, device, os, channel, click_time, chunk_no
        FROM test_log
    )
)
