-- uses: dim_station, station_reference_refresh
select 'not_in_feed' as gap, station_id, station_name
from dim_station anti join station_reference_refresh on short_name = station_id
union all
select distinct 'no_reference', station_id, null
from availability_history anti join station_reference_refresh on gbfs_station_id = station_id
union all
select if(short_name is null, 'no_short_name', 'no_trips'), gbfs_station_id, station_name
from station_reference_refresh anti join dim_station on short_name = station_id
