grouped AS (
    SELECT split, is_attributed, 'ip' AS key_columns,
           coalesce(ip::VARCHAR, 'NA') AS key_text FROM clicks
    UNION ALL
    SELECT split, is_attributed, 'app' AS key_columns,
           coalesce(app::VARCHAR, 'NA') AS key_text FROM clicks
    UNION ALL
    SELECT split, is_attributed, 'device' AS key_columns,
           coalesce(device::VARCHAR, 'NA') AS key_text FROM clicks
    UNION ALL
    SELECT split, is_attributed, 'os' AS key_columns,
           coalesce(os::VARCHAR, 'NA') AS key_text FROM clicks
    UNION ALL
    SELECT split, is_attributed, 'channel' AS key_columns,
           coalesce(channel::VARCHAR, 'NA') AS key_text FROM clicks
    UNION ALL
    SELECT split, is_attributed, 'app_channel' AS key_columns,
           coalesce(app::VARCHAR, 'NA') || '_' || coalesce(channel::VARCHAR, 'NA') AS key_text FROM clicks
    UNION ALL
    SELECT split, is_attributed, 'app_os' AS key_columns,
           coalesce(app::VARCHAR, 'NA') || '_' || coalesce(os::VARCHAR, 'NA') AS key_text FROM clicks
    UNION ALL
    SELECT split, is_attributed, 'app_device' AS key_columns,
           coalesce(app::VARCHAR, 'NA') || '_' || coalesce(device::VARCHAR, 'NA') AS key_text FROM clicks
)
