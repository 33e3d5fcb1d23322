WITH ${clicks}, ${grouped_clicks}
SELECT key_columns, count(*) AS n_groups, min(size) AS min_size, max(size) AS max_size,
       round_even(100 * sum(size) / count(*), 0) / 100 AS mean_size, median(size) AS median_size
FROM (SELECT key_columns, count(*) AS size FROM grouped GROUP BY key_columns, key_text)
GROUP BY key_columns
