WITH scores AS (SELECT DISTINCT path, row_id, is_attributed AS label, is_attributed_oof AS score FROM oof_scores),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY path ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY path, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT path, ${auc_from_ranks}, 2 * auc - 1 AS gini
FROM ranked
GROUP BY path
