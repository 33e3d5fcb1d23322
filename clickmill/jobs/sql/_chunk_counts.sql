counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY split, chunk_no, ip, day, hour) AS ip_day_hour_count,
           count(*) OVER (PARTITION BY split, chunk_no, ip, app) AS ip_app_count,
           count(*) OVER (PARTITION BY split, chunk_no, ip, app, os) AS ip_app_os_count,
           count(*) OVER (PARTITION BY split, chunk_no, ip, device) AS ip_device_count,
           count(*) OVER (PARTITION BY split, chunk_no, app, channel) AS app_channel_count
    FROM clicks
),
binned AS (
    SELECT *,
           (length(bin(1 + ip_day_hour_count)) - 1)::INT AS ip_day_hour_bin,
           (length(bin(1 + ip_app_count)) - 1)::INT AS ip_app_bin,
           (length(bin(1 + ip_app_os_count)) - 1)::INT AS ip_app_os_bin,
           (length(bin(1 + ip_device_count)) - 1)::INT AS ip_device_bin,
           (length(bin(1 + app_channel_count)) - 1)::INT AS app_channel_bin
    FROM counted
)
