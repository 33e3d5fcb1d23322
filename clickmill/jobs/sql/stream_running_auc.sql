WITH due AS (
    SELECT chunk_no FROM train_log GROUP BY chunk_no QUALIFY row_number() OVER (ORDER BY chunk_no) % 2 = 0
),
ranked AS (
    SELECT chunk_no, is_attributed AS label, score,
           rank() OVER (PARTITION BY chunk_no ORDER BY score NULLS LAST)
               + (count(*) OVER (PARTITION BY chunk_no, score) - 1) / 2 AS mid_rank
    FROM train_log
    JOIN due USING (chunk_no)
    LEFT JOIN (
        SELECT DISTINCT row_id, is_attributed_oof AS score FROM oof_scores WHERE path = 'oof/factor_oof.csv'
    ) USING (row_id)
),
judged AS (
    SELECT *, list(auc) FILTER (auc IS NOT NULL) OVER (ORDER BY chunk_no) AS aucs_so_far
    FROM (SELECT chunk_no, ${auc_from_ranks} FROM ranked GROUP BY chunk_no)
)
SELECT chunk_no, n_positives + n_negatives AS n_scored, auc,
       list_reduce(aucs_so_far, lambda running, newest: 0.8 * running + 0.2 * newest) AS running_auc
FROM judged
