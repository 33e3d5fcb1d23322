WITH ${clicks}
SELECT column_name, ${summary}
FROM (
    SELECT unnest(['ip', 'app', 'device', 'os', 'channel', 'hour']) AS column_name,
           unnest([ip, app, device, os, channel, hour])::DOUBLE AS value
    FROM clicks
)
GROUP BY column_name
