-- uses: timely_readings
select distinct delivery_hour, station_id, window_start,
       avg(num_bikes_available) over so_far as avg_bikes_available, count(*) over so_far as readings
from timely_readings
window so_far as (partition by station_id, window_start order by delivery_hour)
