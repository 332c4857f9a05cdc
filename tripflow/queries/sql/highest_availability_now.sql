-- uses: newest_window, station_directory
select row_number() over (order by round(w.avg_bikes_available) desc, w.station_id) as place, display_name,
       short_name as station_id, round(w.avg_bikes_available) as avg_bikes_available, window_start
from newest_window as w
join station_directory using (station_id)
qualify place <= 10
