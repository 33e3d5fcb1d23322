WITH ${clicks},
features AS (
    SELECT split, id, is_attributed, ip, app, channel, device, os, hour, day,
           count(channel) OVER (PARTITION BY ip, day, in_test_hh) AS nip_day_test_hh,
           ${behaviour},
           ${identical_history},
           ${app_history}
    FROM clicks
),
extremes AS (
    UNPIVOT (SELECT max(COLUMNS('^(ip|app|device|os|channel|nip_.*|.*_count_.*|.*_clicks)$'))::BIGINT FROM features)
    ON COLUMNS(*) INTO NAME name VALUE largest
),
too_wide AS (
    SELECT name || CASE WHEN largest < 2 ^ 31 THEN ':int' ELSE ':bigint' END AS entry, name
    FROM extremes
    WHERE largest >= CASE
        WHEN name IN ('ip', 'app_count_channel', 'channel_count_app', 'prev_app_clicks', 'future_app_clicks')
        THEN 2 ^ 31 ELSE 2 ^ 15 END
)
SELECT * EXCLUDE (ip, prev_identical_clicks, future_identical_clicks, prev_app_clicks, future_app_clicks) REPLACE (
           is_attributed::TINYINT AS is_attributed, hour::TINYINT AS hour, day::TINYINT AS day,
           ip_app_channel_var_day::FLOAT AS ip_app_channel_var_day,
           ip_app_os_var_hour::FLOAT AS ip_app_os_var_hour,
           ip_day_channel_var_hour::FLOAT AS ip_day_channel_var_hour,
           ip_app_channel_mean_hour::FLOAT AS ip_app_channel_mean_hour,
           app_avgviewperdistinct_ip::FLOAT AS app_avgviewperdistinct_ip,
           ip_nextclick::FLOAT AS ip_nextclick, ip_app_nextclick::FLOAT AS ip_app_nextclick,
           ip_channel_nextclick::FLOAT AS ip_channel_nextclick, ip_os_nextclick::FLOAT AS ip_os_nextclick),
       (SELECT coalesce(string_agg(entry, ',' ORDER BY name), '') FROM too_wide) AS widened
FROM features
