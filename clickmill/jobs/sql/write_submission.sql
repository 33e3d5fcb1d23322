SELECT click_id, score AS score_full,
       printf('%.9f', score)::DOUBLE AS score_9, printf('%.3f', score)::DOUBLE AS score_3
FROM test_log
LEFT JOIN (
    SELECT DISTINCT click_id, is_attributed AS score FROM submissions WHERE path = 'output/online.csv'
) USING (click_id)
