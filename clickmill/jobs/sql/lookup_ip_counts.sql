SELECT click_id, ip, clicks_by_ip
FROM test_log
LEFT JOIN (SELECT ip, count(channel) AS clicks_by_ip FROM train_log GROUP BY ip) USING (ip)
