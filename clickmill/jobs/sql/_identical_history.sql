row_number() OVER (PARTITION BY ip, app, device, os, channel ${in_time_order}) - 1 AS prev_identical_clicks,
count(*) OVER (PARTITION BY ip, app, device, os, channel) - prev_identical_clicks - 1 AS future_identical_clicks
