row_number() OVER (PARTITION BY ip, app ${in_time_order}) - 1 AS prev_app_clicks,
count(*) OVER (PARTITION BY ip, app) - prev_app_clicks - 1 AS future_app_clicks
