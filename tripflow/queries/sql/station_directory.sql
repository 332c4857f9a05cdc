-- uses: station_reference_refresh, dim_station
select gbfs_station_id as station_id, short_name, coalesce(d.station_name, r.station_name) as display_name
from station_reference_refresh as r
left join dim_station as d on d.station_id = short_name
