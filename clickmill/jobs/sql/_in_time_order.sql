ORDER BY click_time, log_no, id
