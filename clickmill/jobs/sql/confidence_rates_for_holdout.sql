WITH ${clicks},
marked AS (
    SELECT *, split = 'train' AND row_number() OVER (PARTITION BY split ORDER BY id)
                                  <= 95 * count(*) OVER (PARTITION BY split) // 100 AS is_fitted
    FROM clicks
),
rated AS (
    SELECT is_fitted, if(split = 'train', 'valid', 'test') AS split, id, is_attributed, ${confidence_rates}
    FROM (SELECT *, if(is_fitted, is_attributed, NULL) AS known_label FROM marked)
)
SELECT * EXCLUDE (is_fitted) FROM rated WHERE NOT is_fitted
