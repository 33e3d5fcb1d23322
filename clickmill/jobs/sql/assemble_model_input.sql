WITH ${clicks},
entries AS (
    SELECT split, id, unnest([app, device, os, channel, hour]) AS value, unnest([0, 1, 2, 3, 4]) AS place
    FROM clicks
),
levels AS (
    SELECT place, value, row_number() OVER (PARTITION BY place ORDER BY value) - 1 AS level
    FROM (SELECT DISTINCT place, value FROM entries WHERE split = 'train' AND value IS NOT NULL)
),
categories AS (
    SELECT split, id, list(coalesce(level, n_levels, 0)::DOUBLE ORDER BY place) AS head
    FROM entries
    LEFT JOIN levels USING (place, value)
    LEFT JOIN (SELECT place, count(*) AS n_levels FROM levels GROUP BY place) USING (place)
    GROUP BY split, id
)
SELECT split, id, is_attributed,
       head || [count(channel) OVER alike, coalesce(var_samp(hour) OVER alike, 0), (count(*) OVER alike = 1)::INT]
           AS features
FROM clicks JOIN categories USING (split, id)
WINDOW alike AS (PARTITION BY ip, app, os)
