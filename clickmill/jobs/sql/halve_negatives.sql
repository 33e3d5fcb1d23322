WITH ${numbered_negatives}
SELECT row_id, position, (position % 2)::INT AS half, ip, click_time
FROM negatives
