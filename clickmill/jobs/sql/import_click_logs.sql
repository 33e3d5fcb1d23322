WITH ${parsed_lines},
logs AS (
    SELECT 'train' AS split, row_number() OVER (ORDER BY path, line_no) - 1 AS id, *
    FROM parsed
    WHERE is_attributed IS NOT NULL
    UNION ALL
    SELECT 'test', click_id, *
    FROM parsed
    WHERE is_attributed IS NULL AND click_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY path, line_no) = 1
)
SELECT split, id, is_attributed, ip, app, device, os, channel, click_time,
       ((row_number() OVER (PARTITION BY split ORDER BY id) - 1) // 10000000)::INT AS chunk_no
FROM logs
