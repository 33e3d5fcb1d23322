SELECT row_id,
       if(is_attributed = 1, 1, 0.2)::DOUBLE * if(hour(click_time) IN (4, 5, 10, 13, 14), 1, 0.5) AS sample_weight,
       if(is_attributed = 1, 0.99, 0.01)::DOUBLE AS class_weight,
       if(is_attributed = 1, 99.7, 1)::DOUBLE AS constant_weight,
       if(is_attributed = 1, sum(1 - is_attributed) OVER () / sum(is_attributed) OVER (), 1) AS ratio_weight
FROM train_log
