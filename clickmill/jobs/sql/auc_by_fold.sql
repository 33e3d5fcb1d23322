WITH scores AS (SELECT DISTINCT path, fold, row_id, is_attributed AS label, is_attributed_oof AS score FROM oof_scores),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY path, fold ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY path, fold, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT *, avg(auc) OVER (PARTITION BY path) AS mean_auc
FROM (SELECT path, fold, ${auc_from_ranks} FROM ranked GROUP BY path, fold)
