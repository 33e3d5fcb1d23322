SELECT split, path, ${summary}
FROM (
    SELECT 'train' AS split, path, row_id, is_attributed_oof AS value FROM oof_scores
    UNION
    SELECT 'test', path, click_id, is_attributed FROM oof_test_scores
)
GROUP BY split, path
