SELECT row_id, day, hour, minute, second, wday AS dow, doy,
       (last_day(click_time) - click_time::DATE)::INT AS days_to_month_end, in_test_hh, epoch_seconds,
       string_split(strftime(click_time, '%Y %m %d %H %M %S'), ' ') AS text_parts
FROM (SELECT *, ${clock} FROM train_log)
