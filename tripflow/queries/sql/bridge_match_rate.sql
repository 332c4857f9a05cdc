-- uses: station_reference_refresh, dim_station
select count(*) as batch_stations,
       count(*) filter (station_id in (select station_id from availability_history)) as direct_matches,
       count(*) filter (station_id in (select short_name from station_reference_refresh)) as bridged_matches,
       bridged_matches / nullif(batch_stations, 0) as match_rate
from dim_station
