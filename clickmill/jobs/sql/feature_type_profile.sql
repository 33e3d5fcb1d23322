WITH ${clicks},
features AS (
    SELECT ip, app, device, os, channel, day, hour, minute, second, ${hourly_counts}, ${basic_counts} FROM clicks
)
SELECT column_name, min(value) AS min_value, max(value) AS max_value,
       CASE WHEN coalesce(max(value), 0) < 2 ^ 7 THEN 'tinyint'
            WHEN max(value) < 2 ^ 15 THEN 'smallint'
            WHEN max(value) < 2 ^ 31 THEN 'int'
            ELSE 'bigint' END AS narrowest_type
FROM (SELECT COLUMNS(*)::BIGINT FROM features) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
