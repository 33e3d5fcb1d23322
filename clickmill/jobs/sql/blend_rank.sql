WITH kept AS (
    SELECT * FROM (SELECT DISTINCT click_id, path, is_attributed AS score FROM submissions)
    QUALIFY count(score) OVER (PARTITION BY click_id) = (SELECT count(DISTINCT path) FROM submissions)
),
ranked AS (
    SELECT click_id,
           (rank() OVER (PARTITION BY path ORDER BY score) + (count(*) OVER (PARTITION BY path, score) - 1) / 2)
               / count(*) OVER (PARTITION BY path) AS share
    FROM kept
)
SELECT click_id, avg(share) AS is_attributed FROM ranked GROUP BY click_id
