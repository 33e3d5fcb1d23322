SELECT ip, day(click_time)::INT AS day, hour(click_time)::INT AS hour,
       count(*) AS n_clicks, count(channel) AS n_channels
FROM train_log
GROUP BY ALL
