WITH ${clicks}, ${grouped_clicks}
SELECT key_columns, key_text, count(*) AS n_clicks, sum(is_attributed)::BIGINT AS n_positives,
       avg(is_attributed) * least(1, ln(count(*)) / ln(100000)) AS conf_rate
FROM grouped
WHERE split = 'train'
GROUP BY key_columns, key_text
