SELECT row_id, is_attributed, is_attributed_oof
FROM train_log
JOIN (SELECT DISTINCT row_id, is_attributed_oof FROM oof_scores WHERE path = 'oof/net_oof.csv') USING (row_id)
