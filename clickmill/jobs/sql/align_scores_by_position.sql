WITH lines AS (
    SELECT path, score, row_number() OVER (PARTITION BY path ORDER BY line_pos) - 1 AS position,
           count(*) OVER (PARTITION BY path) = (SELECT count(*) FROM test_log) AS accepted
    FROM score_vectors
),
ids AS (SELECT click_id, row_number() OVER (ORDER BY click_id) - 1 AS position FROM test_log)
SELECT path, position, if(accepted, click_id, NULL) AS click_id, score, accepted
FROM lines LEFT JOIN ids USING (position)
