avg(known_label) OVER (PARTITION BY ip)
    * least(1, ln(greatest(1, count(known_label) OVER (PARTITION BY ip))) / ln(100000))
    AS ip_confrate,
avg(known_label) OVER (PARTITION BY app)
    * least(1, ln(greatest(1, count(known_label) OVER (PARTITION BY app))) / ln(100000))
    AS app_confrate,
avg(known_label) OVER (PARTITION BY device)
    * least(1, ln(greatest(1, count(known_label) OVER (PARTITION BY device))) / ln(100000))
    AS device_confrate,
avg(known_label) OVER (PARTITION BY os)
    * least(1, ln(greatest(1, count(known_label) OVER (PARTITION BY os))) / ln(100000))
    AS os_confrate,
avg(known_label) OVER (PARTITION BY channel)
    * least(1, ln(greatest(1, count(known_label) OVER (PARTITION BY channel))) / ln(100000))
    AS channel_confrate,
avg(known_label) OVER (PARTITION BY app, channel)
    * least(1, ln(greatest(1, count(known_label) OVER (PARTITION BY app, channel))) / ln(100000))
    AS app_channel_confrate,
avg(known_label) OVER (PARTITION BY app, os)
    * least(1, ln(greatest(1, count(known_label) OVER (PARTITION BY app, os))) / ln(100000))
    AS app_os_confrate,
avg(known_label) OVER (PARTITION BY app, device)
    * least(1, ln(greatest(1, count(known_label) OVER (PARTITION BY app, device))) / ln(100000))
    AS app_device_confrate
