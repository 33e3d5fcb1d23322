WITH ${numbered_negatives}
SELECT row_id, position, least(position // greatest(1, 60 * n_rows // 185), 2)::INT AS block_no
FROM negatives
