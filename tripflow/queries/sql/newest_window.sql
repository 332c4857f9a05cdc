select * from availability_history where window_start = (select max(window_start) from availability_history)
