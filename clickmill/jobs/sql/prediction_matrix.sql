WITH ${clicks}, ${model_scores}
SELECT split, id, is_attributed,
       max(score) FILTER (model = 'factor') AS is_attributed_oof0,
       max(score) FILTER (model = 'net') AS is_attributed_oof1,
       max(score) FILTER (model = 'trees') AS is_attributed_oof2
FROM clicks JOIN model_scores USING (split, id)
WHERE model IN ('factor', 'net', 'trees')
GROUP BY split, id, is_attributed
