thinned AS (
    SELECT * FROM train_log
    QUALIFY is_attributed = 1 OR row_number() OVER (PARTITION BY is_attributed ORDER BY row_id) % 2 = 1
)
