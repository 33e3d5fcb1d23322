lead(epoch_seconds) OVER (PARTITION BY ip, app, device, os ${in_time_order})
