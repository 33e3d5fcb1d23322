day(click_time)::INT AS day, hour(click_time)::INT AS hour,
minute(click_time)::INT AS minute, second(click_time)::INT AS second,
(isodow(click_time) - 1)::INT AS wday, dayofyear(click_time)::INT AS doy,
CASE WHEN hour(click_time) IN (4, 5, 9, 10, 13, 14) THEN 1
     WHEN hour(click_time) IN (6, 11, 15) THEN 2
     ELSE 3 END AS in_test_hh,
epoch(click_time)::BIGINT AS epoch_seconds
