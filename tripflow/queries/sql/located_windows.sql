-- uses: station_reference_refresh, located_stations
select h.*, lat, lng, window_start = (select max(window_start) from availability_history) as is_newest
from availability_history as h
join station_reference_refresh on gbfs_station_id = h.station_id
join located_stations as s on s.station_id = short_name
