WITH ${parsed_lines},
sorted_out AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN is_attributed IS NOT NULL THEN 'train'
        WHEN click_id IS NULL THEN 'unidentified'
        WHEN row_number() OVER (PARTITION BY click_id, is_attributed ORDER BY path, line_no) > 1 THEN 'repeat'
        ELSE 'test' END AS status
    FROM parsed
)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS file_position,
       (dense_rank() OVER (ORDER BY path) - 1)::INT AS chunk_no, status,
       if(status IN ('train', 'test'), row_number() OVER (PARTITION BY status ORDER BY path, line_no) - 1, NULL)
           AS position,
       click_id, ip, app, device, os, channel, click_time, is_attributed
FROM sorted_out
