-- uses: delivered_facts, dim_station
select row_number() over (order by count(ride_id) desc, station_name) as place, station_name,
       count(ride_id) as trip_count
from delivered_facts
join dim_station on station_id = start_station_id
group by station_name
qualify place <= 10
