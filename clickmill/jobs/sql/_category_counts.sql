WITH ${clicks},
labelled AS (
    SELECT *, if(split = 'train' AND row_number() OVER (PARTITION BY split ORDER BY id)
                     <= 9 * count(*) OVER (PARTITION BY split) // 10, is_attributed, NULL) AS fitted_label
    FROM clicks
)
SELECT predictor, coalesce(value, -1)::BIGINT AS value,
       count(fitted_label) AS n_clicks, count(*) FILTER (fitted_label = 1) AS n_positives
FROM (
    SELECT fitted_label, unnest(['ip', 'app', 'device', 'os', 'channel', 'hour']) AS predictor,
           unnest([ip, app, device, os, channel, hour]) AS value
    FROM labelled
)
GROUP BY ALL
