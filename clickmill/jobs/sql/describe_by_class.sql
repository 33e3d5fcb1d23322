SELECT is_attributed, column_name, ${summary}
FROM (
    SELECT is_attributed, unnest(['ip', 'app', 'device', 'os', 'channel']) AS column_name,
           unnest([ip, app, device, os, channel])::DOUBLE AS value
    FROM train_log
)
GROUP BY is_attributed, column_name
