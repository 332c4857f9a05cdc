-- uses: timely_readings
select station_id, window_start, window_end, avg(num_bikes_available) as avg_bikes_available, count(*) as readings
from timely_readings
group by all
