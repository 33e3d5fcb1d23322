numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS position, count(*) OVER () AS n_rows
    FROM train_log
)
