WITH ${numbered_log}, ${pseudo_labels}
SELECT 'train' AS split, row_id AS id, ip, app, device, os, channel, click_time, is_attributed AS label,
       if(position < 9 * n_rows // 10, 'fit', 'valid') AS role, false AS is_pseudo
FROM numbered
UNION ALL
SELECT 'test', *, 'fit', true FROM pseudo
