WITH ${model_scores}
SELECT * FROM model_scores
WHERE model <> ''
QUALIFY count(DISTINCT split) OVER (PARTITION BY model) = 2
