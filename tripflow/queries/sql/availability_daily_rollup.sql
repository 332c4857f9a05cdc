select station_id, timezone('UTC', window_start)::date as utc_date, count(*) as window_count,
       count(avg_bikes_available) as measured_windows, count(*) filter (avg_bikes_available = 0) as empty_windows,
       avg(avg_bikes_available) as mean_bikes, min(avg_bikes_available) as min_bikes,
       max(avg_bikes_available) as max_bikes
from availability_history
where utc_date < (select timezone('UTC', max(window_start))::date - 2 from availability_history)
group by all
