count(score) FILTER (label = 1) AS n_positives,
count(score) FILTER (label = 0) AS n_negatives,
(sum(mid_rank) FILTER (label = 1 AND score IS NOT NULL) - n_positives * (n_positives + 1) / 2)
    / nullif(n_positives * n_negatives, 0) AS auc
