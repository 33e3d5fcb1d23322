WITH ${clicks},
centred AS (
    SELECT *, hour - avg(hour) OVER (PARTITION BY ip) AS off_ip,
           hour - avg(hour) OVER (PARTITION BY ip, app, channel) AS off_ad
    FROM clicks
)
SELECT split, id,
       count(channel) OVER (PARTITION BY ip, day) AS ip_day_count_channel,
       avg(hour) OVER (PARTITION BY app) AS app_mean_hour,
       var_samp(hour) OVER (PARTITION BY channel) AS channel_var_hour,
       CASE WHEN count(*) OVER by_ip < 3 THEN NULL
            WHEN min(hour) OVER by_ip = max(hour) OVER by_ip OR abs(skewness(off_ip) OVER by_ip) < 1e-7 THEN 0
            ELSE skewness(off_ip) OVER by_ip END AS ip_skew_hour,
       CASE WHEN count(*) OVER by_ad < 3 THEN NULL
            WHEN min(hour) OVER by_ad = max(hour) OVER by_ad OR abs(skewness(off_ad) OVER by_ad) < 1e-7 THEN 0
            ELSE skewness(off_ad) OVER by_ad END AS ip_app_channel_skew_hour,
       count(DISTINCT ip) OVER (PARTITION BY app) AS app_nunique_ip,
       count(DISTINCT device) OVER (PARTITION BY ip, os) AS ip_os_nunique_device,
       row_number() OVER (PARTITION BY ip, channel ${in_time_order}) - 1 AS ip_channel_cumcount_app
FROM centred
WINDOW by_ip AS (PARTITION BY ip), by_ad AS (PARTITION BY ip, app, channel)
