WITH ${numbered_log}
SELECT row_id, position,
       position >= 95 * n_rows // 100 AS valid_5,
       position >= 9 * n_rows // 10 AS valid_10,
       position >= n_rows - (n_rows + 73) // 74 AS valid_last_k
FROM numbered
