WITH ${clicks}, ${chunk_counts},
spelled AS (
    SELECT * REPLACE (coalesce(device::VARCHAR, 'NA') AS device, coalesce(os::VARCHAR, 'NA') AS os,
                      coalesce(channel::VARCHAR, 'NA') AS channel)
    FROM binned
)
SELECT split, id,
       ['XI' || ip, 'XA' || app, 'XD' || device, 'XO' || os, 'XC' || channel, 'XWD' || day, 'XH' || hour,
        'XAXC' || app || '_' || channel, 'XOXC' || os || '_' || channel, 'XAXD' || app || '_' || device,
        'XAXOCXC' || app || '_' || os || '_' || channel, 'XIXA' || ip || '_' || app, 'XAXO' || app || '_' || os,
        'XIDHC' || ip_day_hour_bin, 'XIAC' || ip_app_bin, 'XAOC' || ip_app_os_bin, 'XIDC' || ip_device_bin,
        'XAC' || app_channel_bin] AS tokens
FROM spelled
