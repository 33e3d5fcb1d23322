WITH ${clicks}
SELECT coalesce(split, 'pooled') AS scope, column_name, count(*) AS n_rows, count(value) AS n_filled,
       max(value) AS max_value, max(value) + 1 AS domain_size
FROM (
    SELECT split, unnest(['ip', 'app', 'device', 'os', 'channel']) AS column_name,
           unnest([ip, app, device, os, channel]) AS value
    FROM clicks
)
GROUP BY GROUPING SETS ((split, column_name), (column_name))
