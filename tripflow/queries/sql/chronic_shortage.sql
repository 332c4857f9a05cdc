-- uses: station_directory
select row_number() over (order by count(*) desc, display_name, short_name) as place, display_name, short_name,
       count(*) as empty_windows, round_even(count(*) * 50 / 60, 0) / 10 as hours_empty
from availability_history
join station_directory using (station_id)
where avg_bikes_available = 0
group by display_name, short_name
qualify place <= 10
