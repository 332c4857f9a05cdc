-- uses: windowed_readings
select station_id, window_start, window_end, avg(num_bikes_available) as avg_bikes_available,
       count(*) as report_count
from (select distinct station_id, window_start, window_end, event_time, num_bikes_available from windowed_readings)
where num_bikes_available is not null
group by all
