-- uses: station_directory
select station_id as gbfs_station_id, short_name, display_name, count(*) as window_count,
       max(window_start) as last_window_start, avg(avg_bikes_available) as mean_bikes
from availability_history
join station_directory using (station_id)
group by all
