model_scores AS (
    SELECT regexp_extract(path, '(?s)^oof/(.+)_oof\.csv$', 1) AS model, 'train' AS split,
           row_id AS id, is_attributed_oof AS score
    FROM oof_scores
    UNION
    SELECT regexp_extract(path, '(?s)^oof_test/(.+)_oof_test\.csv$', 1), 'test', click_id, is_attributed
    FROM oof_test_scores
)
