WITH ${clicks}, ${chunk_counts}
SELECT id AS row_id, chunk_no,
       ip_day_hour_count, ip_app_count, ip_app_os_count, ip_device_count, app_channel_count,
       ip_day_hour_bin, ip_app_bin, ip_app_os_bin, ip_device_bin, app_channel_bin
FROM binned
WHERE split = 'train'
