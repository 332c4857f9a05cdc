-- uses: delivered_facts, station_reference_refresh
select 'unique_ride_id' as test_name, ride_id as failing_value, count(*) as failing_rows
from delivered_facts group by ride_id having count(ride_id) > 1
union all
select 'not_null_ride_id', ride_id, count(*) from delivered_facts where ride_id is null group by ride_id
union all
select 'known_start_station', start_station_id, count(*)
from delivered_facts anti join station_reference_refresh on short_name = start_station_id
where start_station_id is not null group by start_station_id
union all
select 'known_end_station', end_station_id, count(*)
from delivered_facts anti join station_reference_refresh on short_name = end_station_id
where end_station_id is not null group by end_station_id
