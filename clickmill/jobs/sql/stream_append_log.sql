SELECT chunk_no, count(*) AS n_clicks, sum(is_attributed)::BIGINT AS n_positives,
       min(click_time) AS first_time, max(click_time) AS last_time,
       (sum(count(*)) OVER (ORDER BY chunk_no))::BIGINT AS clicks_so_far
FROM train_log
GROUP BY chunk_no
